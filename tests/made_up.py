"""Small synthetic input tables covering as many edge cases as possible. All data here is for tests only."""

import io
import random
import struct
import zipfile
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np

from fitmill.sources.tables import FLEET_FIELDS, METRIC_COLUMNS
from tests.by_hand import png_filter_predictor
from tests.helpers import INF, NAN

FLEET_HEADER = ",".join(field.split()[0] for field in FLEET_FIELDS.split(", "))
SIGN_HEADER = ",".join(["label", *(f"pixel{i}" for i in range(1, 785))])
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)
# In UTF-16 order the second sorts before the first; in code point order it does not.
HIGH_LETTER = chr(0xFF5A)
ASTRAL_LETTER = chr(0x1D400)


def make_timestamp(minutes):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def png(picture, filters=(0, 1, 2, 3, 4), pieces=1):
    """Encode a ``height x width x channels`` array as PNG, cycling through the given scanline filters."""
    height, width, channels = picture.shape
    data, prev_row = bytearray(), [0] * (width * channels)
    for row_index, row in enumerate(picture.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        data += bytes(
            [
                filter_type,
                *(
                    (
                        row[i]
                        - png_filter_predictor(filter_type, row, prev_row, i, channels)
                    )
                    % 256
                    for i in range(len(row))
                ),
            ]
        )
        prev_row = row
    compressed = zlib.compress(data)
    size = len(compressed) // pieces + 1
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    body = b"".join(
        png_chunk(b"IDAT", compressed[start : start + size])
        for start in range(0, len(compressed), size)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + png_chunk(b"IHDR", header)
        + body
        + png_chunk(b"IEND", b"")
    )


def bmp(picture, top_down=False):
    height, width, _ = picture.shape
    rows = [
        row[:, ::-1].tobytes() + bytes(-width * 3 % 4)
        for row in (picture if top_down else picture[::-1])
    ]
    info_header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        0,
        0,
        0,
        0,
        0,
    )
    return (
        b"BM"
        + struct.pack("<IHHI", 54 + sum(map(len, rows)), 0, 0, 54)
        + info_header
        + b"".join(rows)
    )


def random_image(seed, height=9, width=7, channels=1):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def sign_line(label="3", first="7", count=784):
    return ",".join([label, first, *(str(i % 256) for i in range(count - 1))])


def car_line(car_id="c1", model="m", rating="4.5", year="2020", riders="10"):
    return f"{car_id},{model},economy,petrol,{rating},{year},{riders},1.0,2,3,.5,4,5,6,7.,brake_wear"


def with_duplicates(rows, rng):
    rows = [*rows, *rng.sample(rows, len(rows) // 10)]
    rng.shuffle(rows)
    return rows


def fleet_cars(source):
    def random_float(stddev):
        return (
            source.choice([None, NAN, INF, -INF, -0.0, 0.0])
            if source.random() < 0.1
            else round(source.gauss(0, stddev), 1)
        )

    return [
        {
            "row_no": source.choice([-1, 1]) * (index + 1) ** 6,
            "car_id": source.choice([None, "", f"car {index % 50}"]),
            "model": source.choice(
                [
                    None,
                    "",
                    "nan",
                    " nan",
                    "hot",
                    "hot",
                    "hot",
                    'a,"b"\nc',
                    "é",
                    "e" + chr(0x301),
                ]
            ),
            "car_type": (
                "alone"
                if index == 7
                else source.choice(
                    [None, "", " ", "a", "A", "a", HIGH_LETTER, ASTRAL_LETTER]
                )
            ),
            "fuel_type": None,
            "car_rating": random_float(2),
            "year_to_work": source.choice([None, 2020]),
            "riders": (
                2**62 if index == 3 else source.choice([None, source.randrange(1000)])
            ),
            "distance_km": random_float(1e6),
            "speed_max": source.choice([None, NAN, INF]),
            "hard_brakes": source.choice([None, -(2**31), 2**31 - 1, 0]),
            "idle_share": random_float(1),
            "service_visits": source.randrange(5),
            "driver_count": source.randrange(50),
            "target_reg": random_float(10 if index % 15 else 300),
            "target_class": source.choice(
                [None, "", " ", "a", "B", "b", "b", HIGH_LETTER, ASTRAL_LETTER]
            ),
        }
        for index in range(333)
    ]


def delivered_files():
    """Build rows of fleet CSV files and sign archives, most of them deliberately corrupted."""
    fleet_records = [
        car_line(),
        car_line(),
        "",
        car_line(model='"a,""b""\r\n\n\\"'),
        car_line(
            car_id="",
            model='""',
            rating='"-1e2"',
            year="+7",
            riders="9223372036854775807",
        ),
        car_line(model=" nan ", rating="", year="", riders=""),
        car_line(rating="NaN"),
        car_line(rating="1e999"),
        car_line(rating="4d"),
        car_line(rating=" 4"),
        car_line(year="2020.0"),
        car_line(year="2147483648"),
        car_line(year='"1\n"'),
        car_line() + ",",
        " ",
        "," * 15,
        FLEET_HEADER,
        car_line(model='"' + 'x""' * 20_000 + '"'),
    ]
    sign_lines = [
        sign_line(),
        "",
        sign_line(),
        sign_line("24", "0000000000000000000000255"),
        SIGN_HEADER,
        sign_line(count=783),
    ]
    sign_lines += [
        sign_line("25"),
        *(
            sign_line(first=pixel)
            for pixel in ("256", "", "-1", "1.0", " 1", "٣", "9" * 30, str(2**64 + 1))
        ),
    ]
    valid_zip = make_zip(
        {"a.csv": "\n".join([SIGN_HEADER, *sign_lines]), "notes.txt": "stray"}
    )
    uncompressed_zip = make_zip(
        {"a.csv": f"{SIGN_HEADER}\n{sign_line('11')}\n"}, zipfile.ZIP_STORED
    )
    contents = {
        "fleet/lf.csv": "\n".join([FLEET_HEADER, *fleet_records]).encode(),
        "fleet/crlf.csv": "\r\n".join(
            [BYTE_ORDER_MARK + FLEET_HEADER, *fleet_records, ""]
        ).encode(),
        "fleet/header only.csv": FLEET_HEADER.encode(),
        "fleet/empty.csv": b"",
        "fleet/wrong header.csv": f"{FLEET_HEADER.upper()}\n{car_line()}".encode(),
        "fleet/late header.csv": f"\n{FLEET_HEADER}\n{car_line()}".encode(),
        "fleet/binary.csv": b"\xff\xfe\x00",
        "signs/good.zip": valid_zip,
        "signs/same bytes.zip": valid_zip,
        "signs/crlf.zip": make_zip(
            {"inner/a.csv": "\r\n".join([SIGN_HEADER, *sign_lines, ""])}
        ),
        "signs/header only.zip": make_zip({"a.csv": SIGN_HEADER}),
        "signs/cut.zip": valid_zip[:-30],
        "signs/wrong checksum.zip": uncompressed_zip.replace(b"\n11,7", b"\n12,7"),
        "signs/two.zip": make_zip({"a.csv": SIGN_HEADER, "b.csv": SIGN_HEADER}),
        "signs/none.zip": make_zip({"a.CSV": SIGN_HEADER}),
        "signs/no header.zip": make_zip({"a.csv": sign_line()}),
        "signs/empty.zip": b"",
        "elsewhere/fleet/a.csv": FLEET_HEADER.encode(),
    }
    return [
        {"file_path": path, "received_at": make_timestamp(0), "file_bytes": content}
        for path, content in contents.items()
    ]


def sign_images(source):
    def random_pixels():
        return [source.randrange(256) for _ in range(784)]

    invalid_pixels = [
        None,
        [],
        random_pixels()[1:],
        [*random_pixels(), 0],
        [None, *random_pixels()[1:]],
        [256, *random_pixels()[1:]],
        [-1] * 784,
        [None] * 784,
    ]
    return [
        {
            "image_id": (index - 20) * 10**15,
            "source_set": source.choice(["train", "train", "test", "other"]),
            "label": source.choice([0, 1, 24, 24, 24, 25, -1, None]),
            "pixels": pixels,
        }
        for index, pixels in enumerate(
            [
                *invalid_pixels,
                *invalid_pixels,
                [0] * 784,
                [255] * 784,
                *(random_pixels() for _ in range(70)),
            ]
        )
    ]


def digit_images(source):
    contents = [
        None,
        b"",
        bytes(783),
        bytes(785),
        bytes(784),
        b"\xff" * 784,
        *(source.randbytes(784) for _ in range(30)),
    ]
    return [
        {
            "image_id": (-3) ** index,
            "source_set": source.choice(["train", "train", "test", "Test"]),
            "label": source.choice([None, 3, 11]),
            "pixel_bytes": content,
        }
        for index, content in enumerate(contents)
    ]


def xray_tables(source):
    valid_png = png(random_image(0))
    contents = {
        f"images/p{n}.png": png(
            random_image(n, 3 + n % 5, 9 - n % 7, (1, 3, 4)[n % 3]), pieces=n % 3 + 1
        )
        for n in range(40)
    }
    # Deliberately corrupted or misnamed files.
    edge_cases = {
        "a empty.png": b"",
        "cut.png": valid_png[:-20],
        "text.png": b"no picture",
        'comma, "quote".png': valid_png,
        "line\r\nbreak.png": valid_png,
        " padded.png": valid_png,
        ".png": png(random_image(1, 1, 1)),
        "снимок.v2.png": png(random_image(2, 230, 40)),
        "bitmap.png": bmp(random_image(3, channels=3)),
        f"{HIGH_LETTER}.png": valid_png,
        f"{ASTRAL_LETTER}.png": valid_png,
        "upper.PNG": valid_png,
        "mixed.Png": valid_png,
        "down.BMP": bmp(random_image(4, channels=3), top_down=True),
        "named.jpg": valid_png,
        "png": valid_png,
        "deeper/p1.png": valid_png,
        "folder.png/plain": valid_png,
    }
    contents |= {
        f"{folder}{name}": content
        for folder in ("images/", "test_png/", "")
        for name, content in edge_cases.items()
    }
    image_names = [
        *(
            path.removeprefix("images/")
            for path in contents
            if path.startswith("images/")
        ),
        "absent.png",
        "P1.PNG",
        "",
    ]
    findings = [
        None,
        "",
        "No Finding",
        "No Finding",
        "no finding",
        "No Finding ",
        "Mass|Nodule",
        'a,"b"\r\n',
    ]
    padding = ["", "", " ", "\t", "\r", NO_BREAK_SPACE, WIDE_SPACE]
    return {
        "xray_files": [
            {
                "file_path": path,
                "modified_at": make_timestamp(source.randrange(99)),
                "file_bytes": content,
            }
            for path, content in contents.items()
        ],
        "xray_entries": [
            {
                "line_no": line_no,
                "image_index": (
                    "p2.png"
                    if line_no % 3 == 0
                    else source.choice([*image_names, None, " p3.png"])
                ),
                "finding_labels": source.choice(findings),
                "patient_id": source.choice([None, 1, 2]),
                "entered_at": source.choice(
                    [None, make_timestamp(source.randrange(99))]
                ),
            }
            for line_no in source.sample(range(-200, 200), 150)
        ],
        "xray_lists": [
            {
                "list_name": list_name,
                "line_text": source.choice(padding)
                + source.choice(image_names)
                + source.choice(padding),
            }
            for list_name in ["train_val"] * 110 + ["test"] * 25 + ["all", "entry"] * 3
        ],
    }


def training_runs(source):
    # Fake credentials, for tests only.
    param_names = [
        "learning_rate",
        "Learning_Rate",
        "API_KEY",
        "MY_SECRET",
        "key",
        "",
        None,
    ]
    param_values = [
        None,
        "",
        "0.1",
        "12345678",
        "123456789",
        ASTRAL_LETTER * 8,
        ASTRAL_LETTER * 9,
        "made-up-credential",
    ]
    elapsed_values = [
        None,
        "",
        "8.6",
        " 3661 ",
        "12,5",
        "nan",
        "-4",
        "-0",
        "1e12",
        "1.1e12",
        "+.5e2",
        "7.",
        "1d",
        "59.9999",
        "5\n",
        "0x10",
    ]
    # Deliberately malformed metrics CSV files.
    metric_files = [
        None,
        "",
        "epoch",
        "\nepoch\n1",
        "valid_f1,extra,epoch,valid_f1\r\n0.5,x,1,bad\r\n\r\nnan,,,\r\n-inf,,+2,\r\n"
        "inf,,1.0,\r\nNaN,,1,\r\n1e-3,,2147483648,\r\n",
        "epoch,step,train_loss\n0,9223372036854775807,.5\n0,1\n0,1,2,3\nepoch,step,train_loss\n"
        ',,\n 1,1,1\n1,1,"1"\n \n1,1,1d',
    ]

    def random_curve():
        points = [
            source.choice([None, NAN, -INF, *range(source.choice([3, 400]))])
            for _ in range(source.choice([0, 2, 51, 160]))
        ]
        return source.choice(
            [
                None,
                *(
                    {"metric": name, "points": values}
                    for name in ("loss", "loss", None)
                    for values in (points, points, None)
                ),
            ]
        )

    return [
        {
            "run_id": run_id,
            "experiment": "xray" if run_id % 9 else "fleet",
            "started_at": make_timestamp(0),
            "elapsed": elapsed_values[run_id % len(elapsed_values)],
            "monitor": source.choice(
                [
                    *["valid_f1"] * 6,
                    "valid_loss",
                    "valid_loss",
                    "Valid_f1",
                    "step",
                    None,
                ]
            ),
            "monitor_mode": source.choice([*["max"] * 5, "min", "min", "MAX", None]),
            "patience": source.choice([None, -1, 0, 1, 2, 5, 2**31 - 1]),
            "pos_weight": source.choice([None, NAN, INF, 0.0, -1.0, 2.5, 0.5]),
            "params": (
                source.choice([None, []])
                if run_id % 7 == 0
                else [
                    None,
                    *(
                        {
                            "param": source.choice(param_names),
                            "setting": source.choice(param_values),
                        }
                        for _ in range(8)
                    ),
                ]
            ),
            "eval_curves": (
                [random_curve() for _ in range(run_id % 4)] if run_id % 11 else None
            ),
            "metrics_csv": metric_files[run_id % len(metric_files)],
        }
        for run_id in range(1, 70)
    ]


def metric_log(source):
    def random_metric_value():
        return (
            source.choice([NAN, INF, -INF])
            if source.random() < 0.04
            else source.choice([None, source.randrange(-2, 9) / 8])
        )

    epochs = [None, -(2**31), -1, *range(8), 4095, 4096, 4097, 9000, 70_000, 2**31 - 1]
    rows = [
        {
            "run_id": run_id,
            "line_no": line_no**9,
            "epoch": source.choice(epochs),
            "step": source.randrange(99),
        }
        | {name: random_metric_value() for name in METRIC_COLUMNS}
        | {"logged_at": make_timestamp(source.randrange(999))}
        for run_id in range(75)
        for line_no in range(source.choice([0, 1, 6, 30]))
    ]
    return with_duplicates(rows, source)


def scalar_reports(source):
    reports = [
        {
            "report_id": report_id,
            "run_id": source.choice([1, 1, 2]),
            "title": source.choice(["loss", "Loss", ""]),
            "series": source.choice(["a", "a "]),
            "iteration": source.choice([-10, -3, 0, 5, 10, 10**18]),
            "reading": source.choice(
                [None, NAN, INF, source.random(), -source.random()]
            ),
            "reported_at": make_timestamp(source.randrange(3)),
            "received_at": make_timestamp(source.randrange(9999)),
        }
        for report_id in range(400)
    ]
    return with_duplicates(reports, source)


def step_outputs(source):
    def random_float():
        edge_cases = [
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -0.0,
            1.0,
            900.0,
            -900.0,
            3e38,
            -3e38,
            1e-40,
            -1e-40,
        ]
        return (
            source.choice(edge_cases)
            if source.random() < 0.15
            else source.choice([0.25, -2.0, source.uniform(-1, 2)])
        )

    def random_logits():
        return source.choice(
            [
                None,
                [],
                [0.5, 0.5, 0.5],
                *([random_float() for _ in range(size)] for size in (1, 2, 2, 2, 2)),
            ]
        )

    outputs = []
    for output_id in range(3000):
        task = source.choice(
            ["binary", "multiclass", "multiclass", "adversarial", "Binary"]
        )
        multiclass_logits = [
            source.uniform(-3, 3) for _ in range(source.choice([3, 5]))
        ]
        outputs.append(
            {
                "output_id": output_id,
                "run_id": source.choice([0, 1, 1, 1, 2, 3, 4, source.randrange(5, 40)]),
                "task": task,
                "epoch": source.choice([0, 0, 0, 1, 2, 5, 6, 5000]),
                "phase": source.choice(
                    ["real", "fake", "fooling", "other"]
                    if task == "adversarial"
                    else ["train", "valid"]
                ),
                "batch_idx": source.choice([0, 0, 1, -4]),
                "label": source.choice([None, -1, 0, 0, 0, 1, 1, 1, 2, 4, 2**31 - 1]),
                "score": random_float(),
                "logits": source.choice([random_logits(), multiclass_logits]),
                "logged_at": make_timestamp(
                    source.choice([0, 59, 60, 61, 90, 5000, -(10**8)])
                ),
            }
        )
    return with_duplicates(outputs, source)


def tables():
    rng = random.Random(5)
    builders = (
        fleet_cars,
        sign_images,
        digit_images,
        training_runs,
        metric_log,
        scalar_reports,
        step_outputs,
    )
    return (
        {build.__name__: build(rng) for build in builders}
        | {"delivered_files": delivered_files()}
        | xray_tables(rng)
    )
