"""Tests for reading ZIP archives and IDX files by path."""

import gzip
import hashlib
import io
import struct
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from fitmill.cli import main
from fitmill.plans.signs.dataset import load_sign_archives
from fitmill.sinks.models import load_model
from fitmill.sinks.picture_store import ImageStore
from fitmill.sources.folders import read_folder
from fitmill.sources.idx_files import read_idx_pairs
from fitmill.sources.sign_archives import iter_archive_lines
from fitmill.sources.zip_members import ReadFailure, read_members
from tests import made_up
from tests.helpers import read_csv_lines

FILE_FIELDS = "file_path string, file_bytes binary"


def write_sparse_zip64_archive(path, members):
    """Write a ZIP64 archive whose members start at a 4 GiB offset, using a sparse file to save disk space."""
    with open(path, "wb") as file:
        file.seek(2**32)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members.items():
                archive.writestr(name, content)


def make_idx_pair(labels):
    """Return IDX image and label file contents, with every pixel set to 25 times its image's label."""
    pixel_bytes = b"".join(bytes([25 * label]) * 784 for label in labels)
    header = struct.pack(">4I", 2051, len(labels), 28, 28)
    return header + pixel_bytes, struct.pack(">2I", 2049, len(labels)) + bytes(labels)


def test_loads_sign_archive_over_4_gib_from_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        made_up.SIGN_HEADER,
        made_up.sign_line("3"),
        made_up.sign_line("0" * 2**19),
        made_up.sign_line("5"),
    ]
    write_sparse_zip64_archive(
        tmp_path / "in/train.zip", {"signs.csv": "\n".join(lines)}
    )
    loaded_df = load_sign_archives(
        read_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    ).all_rows()
    assert sorted(row[1:4] for row in loaded_df.collect()) == [
        (2, "ok", 3),
        (3, "bad_line", None),
        (4, "ok", 5),
    ]


def test_archive_is_streamed_with_bounded_memory(tmp_path):
    lines = [made_up.SIGN_HEADER, *[made_up.sign_line()] * 10_000, "7" * 2**24]
    write_sparse_zip64_archive(tmp_path / "a.zip", {"signs.csv": "\n".join(lines)})
    tracemalloc.start()
    with open(tmp_path / "a.zip", "rb") as file:
        line_count, (_, peak_bytes) = (
            sum(1 for _ in iter_archive_lines(file)),
            tracemalloc.get_traced_memory(),
        )
    tracemalloc.stop()
    assert line_count == 10_001 and peak_bytes < 6 * 2**20


def test_io_error_is_not_treated_as_corrupt_archive():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(ReadFailure):
        list(
            iter_archive_lines(
                FailingStream(made_up.make_zip({"a.csv": made_up.SIGN_HEADER}))
            )
        )


def test_archive_members_are_extracted_in_parallel(spark):
    contents = {f"images/{i}.png": bytes([i]) * i for i in range(200)}
    overlapping_members = {"images/": b"", "images/7.png": contents["images/7.png"]}
    archives = [
        ("a.zip", made_up.make_zip(contents)),
        ("0.zip", made_up.make_zip(overlapping_members, zipfile.ZIP_STORED)),
    ]
    members_df = read_members(
        spark.createDataFrame(
            [*archives, ("none.zip", made_up.make_zip({}))], FILE_FIELDS
        )
    )
    rows = members_df.select(
        "file_path", "file_bytes", F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(contents.items())
    assert len({row[2] for row in rows}) == spark.sparkContext.defaultParallelism


# Baseline for the deliberately corrupted archives below.
VALID_ARCHIVE = made_up.make_zip({"a.png": b"content"}, zipfile.ZIP_STORED)


@pytest.mark.parametrize(
    "contents, complaint",
    [
        ([VALID_ARCHIVE[:-9]], "damaged archive 0.zip"),
        (
            [VALID_ARCHIVE.replace(b"content", b"CONTENT")],
            "damaged archive 0.zip, member a.png",
        ),
        (
            [VALID_ARCHIVE, made_up.make_zip({"a.png": b"other"})],
            "different files named a.png",
        ),
    ],
    ids=["directory", "member", "clash"],
)
def test_invalid_archive_error_includes_file_name(spark, contents, complaint):
    archives_df = spark.createDataFrame(
        [(f"{i}.zip", content) for i, content in enumerate(contents)], FILE_FIELDS
    )
    with pytest.raises(Exception, match=complaint):
        read_members(archives_df).collect()


def test_xray_download_unpack_label_and_train_end_to_end(
    spark, odd_tables, tmp_path, run
):
    contents = {
        f"_{i} снимок,.png": made_up.png(made_up.random_image(i)) for i in range(10)
    } | {"e.png": b""}
    members = {f"images/{name}": content for name, content in contents.items()} | {
        "README": b"x"
    }
    write_sparse_zip64_archive(tmp_path / "images_01.ZIP", members)
    positives = list(contents)[:5]
    records = [
        f'"{name}","{finding}"'
        for finding in ("Mass\r\n", "No Finding")
        for name in positives
    ]
    (tmp_path / "entries.csv").write_bytes(
        "\n".join(["Image Index,Finding Labels", *records]).encode()
    )
    (tmp_path / "train.txt").write_text("\n".join(list(contents)[:10]), "utf-8")
    (tmp_path / "test.txt").write_text("e.png\nabsent.png")
    input_paths = [
        str(tmp_path / name) for name in ("", "entries.csv", "train.txt", "test.txt")
    ]
    main(["xray-unpack", "--download", *input_paths, "--out", run.path])

    assert (
        dict(
            ImageStore(spark, f"{run.path}/store")
            .read()
            .select("file_path", "file_bytes")
            .collect()
        )
        == members
    )
    for row in (manifest := run.table("manifest").read().collect()):
        content, label = contents[row.image_index], (
            ("Mass\r\n", 1) if row.image_index in positives else ("No Finding", 0)
        )
        assert row[2:] == (*label, len(content), hashlib.sha256(content).hexdigest())
    assert len(manifest) == 11 and read_csv_lines(run.table("test", "csv"))[1:] == [
        ["e.png", "No Finding", "0"]
    ]
    weights_path = f"{odd_tables}/model_weights.parquet"
    main(
        [
            "xray-train",
            "--unpacked",
            run.path,
            "--weights",
            weights_path,
            "--epochs",
            "1",
            "--out",
            f"{tmp_path}/trained",
        ]
    )
    assert load_model(spark, f"{tmp_path}/trained/version_0/state").description[
        "sizes"
    ] == {"train": 8, "valid": 2}


# Baseline for the deliberately corrupted IDX files below.
IMAGES, LABELS = make_idx_pair([1, 2])


@pytest.mark.parametrize(
    "images, labels, complaint",
    [
        (LABELS + IMAGES, LABELS, "idx3-ubyte: wrong header"),
        (IMAGES[:-1], LABELS, "idx3-ubyte: cut off"),
        (IMAGES, gzip.compress(LABELS)[:-3], "idx1-ubyte: cut off"),
        (IMAGES, LABELS + b"\0", "longer than its header says"),
        (None, LABELS, "idx1-ubyte: no partner"),
        (IMAGES, make_idx_pair([1])[1], "2 pictures, but 1 labels"),
    ],
    ids=["header", "cut", "cut gzip", "long", "partner", "counts"],
)
def test_invalid_idx_file_raises_descriptive_error(spark, images, labels, complaint):
    files = [("train-images-idx3-ubyte", images), ("train-labels-idx1-ubyte", labels)]
    with pytest.raises(Exception, match=complaint):
        read_idx_pairs(
            spark.createDataFrame(files, FILE_FIELDS).dropna().coalesce(1)
        ).collect()
