"""Tests for ingesting delivered files and reading raw input files."""

import csv
import io
import math
import re
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fitmill.plans.fleet.dataset import csv_ingest, load_fleet_files
from fitmill.plans.runs.logs import load_metric_files
from fitmill.plans.signs.dataset import (
    archive_ingest,
    ingest_images,
    delivered_pictures,
    load_sign_archives,
)
from fitmill.sources.files import read_fleet_csv, read_key_lists, read_numbered_csv
from fitmill.sources.fleet_deliveries import parse_csv_deliveries
from fitmill.sources.folders import read_folder
from fitmill.sources.sign_archives import parse_sign_archives
from fitmill.sources.tables import FLEET_FIELDS, read_table
from fitmill.sources.xray_metadata import read_xray_entries_csv
from fitmill.storage import Location
from tests import made_up
from tests.helpers import assert_same_rows, collect_by_key, records, read_input_rows

FLEET_TYPES = dict(field.split() for field in FLEET_FIELDS.split(", "))
FILE_FIELDS = "file_path string, file_bytes binary"


def parse_typed_value(text, data_type):
    if text == "" or data_type == "string":
        return text or None
    if not set(text) <= set("0123456789+-.e"):
        raise ValueError(text)
    value, bits = (
        (float(text), 1023)
        if data_type == "double"
        else (int(text), 31 if data_type == "int" else 63)
    )
    if not math.isfinite(value) or not -(2**bits) <= value < 2**bits:
        raise ValueError(text)
    return value


def fleet_records(content):
    null_fields = dict.fromkeys(FLEET_TYPES)
    rows = list(
        filter(
            None,
            csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline="")),
        )
    )
    if rows[:1] != [list(FLEET_TYPES)]:
        yield {"record_no": 0, "status": "bad_file", **null_fields}
        return
    for record_no, fields in enumerate(rows[1:], 1):
        try:
            values = {
                name: parse_typed_value(field, FLEET_TYPES[name])
                for name, field in zip(FLEET_TYPES, fields, strict=True)
            }
            yield {"record_no": record_no, "status": "ok", **values}
        except ValueError:
            yield {"record_no": record_no, "status": "bad_record", **null_fields}


def sign_lines(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        (member,) = [name for name in archive.namelist() if name.endswith(".csv")]
        header, *lines = re.split("\r?\n", archive.read(member).decode())
    except (zipfile.BadZipFile, ValueError):
        header = None
    if header != made_up.SIGN_HEADER:
        yield {"line_no": 0, "status": "bad_archive", "label": None, "pixels": None}
        return
    for line_no, line in enumerate(lines, 2):
        values = [
            int(field) if field.isascii() and field.isdigit() else 999
            for field in line.split(",")
        ]
        if len(values) == 785 and values[0] < 25 and max(values) < 256:
            yield {
                "line_no": line_no,
                "status": "ok",
                "label": values[0],
                "pixels": values[1:],
            }
        elif line:
            yield {
                "line_no": line_no,
                "status": "bad_line",
                "label": None,
                "pixels": None,
            }


@pytest.mark.parametrize(
    ("query", "folder", "parse"),
    [(csv_ingest, "fleet/", fleet_records), (archive_ingest, "signs/", sign_lines)],
)
def test_ingest_matches_stdlib_reference_parser(spark, tables, query, folder, parse):
    files = [
        row
        for row in read_input_rows(tables, "delivered_files")
        if row["file_path"].startswith(folder)
    ]
    expected = [
        {"file_path": file["file_path"], **row}
        for file in files
        for row in parse(file["file_bytes"])
    ]
    assert_same_rows(records(query(spark, tables)), expected)


def test_corrupted_archive_is_rejected_or_parsed_unchanged(spark):
    content = made_up.make_zip(
        {"a.csv": f"{made_up.SIGN_HEADER}\n{made_up.sign_line()}"}
    )
    # Deliberately corrupt one byte in each copy, covering every offset.
    corrupted = [
        (
            f"{offset} {mask}",
            content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :],
        )
        for offset in range(len(content))
        for mask in (0x01, 0xFF)
    ]
    parsed_df = parse_sign_archives(spark.createDataFrame(corrupted, FILE_FIELDS)).drop(
        "reason", "raw"
    )
    outcomes = [
        list(row.values())[1:]
        for row in collect_by_key(parsed_df, "file_path").values()
    ]
    assert len(outcomes) == len(corrupted)
    allowed = ([0, "bad_archive", None, None], list(next(sign_lines(content)).values()))
    assert all(outcome in allowed for outcome in outcomes)


def test_ingest_infers_split_from_archive_name_and_keeps_ids_stable(spark, run):
    def ingest(*names):
        content = made_up.make_zip(
            {"a.csv": "\n".join([made_up.SIGN_HEADER, made_up.sign_line(), "1,2"])}
        )
        images_df = ingest_images(
            spark.createDataFrame([(name, content) for name in names], FILE_FIELDS), run
        )
        return {
            row.file_path: (row.source_set, row.image_id) for row in images_df.collect()
        }

    first_load = ingest(
        "test/train_latest.zip", "TEST.zip", "contest.zip", "train-test.zip"
    )
    assert first_load == {
        "test/train_latest.zip": ("train", 0),
        "TEST.zip": ("test", 1),
    }
    assert ingest("A train1.zip", "TEST.zip") == first_load | {
        "A train1.zip": ("train", 2)
    }
    quarantine_df = run.table("quarantine").read()
    assert collect_by_key(quarantine_df.where("line_no = 2"), "file_path").keys() == {
        "contest.zip",
        "train-test.zip",
    }
    assert quarantine_df.where("line_no = 3").count() == 5


def test_every_valid_line_is_ingested_as_image(spark, small_tables):
    archives = [
        row
        for row in read_input_rows(small_tables, "delivered_files")
        if row["file_path"].startswith("signs/")
    ]
    lines = {
        (row["file_path"], line["line_no"]): line
        for row in archives
        for line in sign_lines(row["file_bytes"])
    }
    images = collect_by_key(
        delivered_pictures(spark, small_tables), "image_id"
    ).values()
    actual = {
        (row["file_path"], row["line_no"]): (row["label"], row["pixels"])
        for row in images
    }
    assert actual == {
        key: (line["label"], line["pixels"])
        for key, line in lines.items()
        if line["pixels"]
    }


def test_single_large_file_is_parsed_in_parallel(spark):
    fleet_csv = "\n".join([made_up.FLEET_HEADER, *[made_up.car_line()] * 200]).encode()
    signs_zip = made_up.make_zip(
        {"a.csv": "\n".join([made_up.SIGN_HEADER, *[made_up.sign_line()] * 200])}
    )
    for parse, content in (
        (parse_csv_deliveries, fleet_csv),
        (parse_sign_archives, signs_zip),
    ):
        parsed_df = parse(spark.createDataFrame([("large", content)], FILE_FIELDS))
        rows = parsed_df.select("status", F.spark_partition_id()).collect()
        assert [status for status, _ in rows] == ["ok"] * 200
        assert (
            len({partition_id for _, partition_id in rows})
            == spark.sparkContext.defaultParallelism
        )


def test_metadata_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfImage Index,Patient ID,Finding Labels\r\na.png,7,No Finding\r\n"
    )
    (tmp_path / "b.csv").write_text(
        'Note,"Finding Labels",Image Index\nx," Mass,""a""\nb ",b.png\nx,,\n'
    )
    entries = read_xray_entries_csv(spark, str(tmp_path)).collect()
    expected = [
        (1, "a.png", "No Finding", 7),
        (2, "b.png", ' Mass,"a"\nb ', None),
        (3, None, None, None),
    ]
    assert sorted(entry[:4] for entry in entries) == expected
    (tmp_path / "c.csv").write_text("Image Index,Findings\n")
    with pytest.raises(ValueError, match="c.csv: no column 'Finding Labels'"):
        read_xray_entries_csv(spark, str(tmp_path))


def test_reloading_fleet_file_overwrites_its_rows(spark, tmp_path):
    def load(**files):
        rows = [
            (name, "\n".join([made_up.FLEET_HEADER, *lines]).encode())
            for name, lines in files.items()
        ]
        return load_fleet_files(
            spark.createDataFrame(rows, FILE_FIELDS), f"{tmp_path}/cars"
        )

    first_load = load(
        a=[made_up.car_line("old"), made_up.car_line(year="x")],
        b=[made_up.car_line("kept")],
        c=[made_up.car_line()],
    )
    assert [row["reason"] for row in records(first_load.quarantined())] == [
        "year_to_work is no int"
    ]
    second_load = load(a=[made_up.car_line("new")], c=[])
    assert sorted(collect_by_key(second_load.accepted(), "car_id")) == ["kept", "new"]
    assert second_load.quarantined().isEmpty()


def test_reloading_run_metrics_overwrites_its_rows(spark, tmp_path):
    def load(*runs):
        return load_metric_files(
            spark.createDataFrame(list(runs), "run_id bigint, metrics_csv string"),
            f"{tmp_path}/log",
        )

    load((1, "epoch\n0\n1\nx"), (2, "epoch\n5"))
    table = load((1, "step,epoch\n3,9"))
    assert sorted(collect_by_key(table.accepted(), "run_id", "epoch")) == [
        (1, 9),
        (2, 5),
    ]
    assert table.quarantined().isEmpty()


def test_archives_load_exactly_once_across_failures_and_reruns(
    spark, odd_tables, tmp_path, monkeypatch
):
    archives_df = read_table(spark, odd_tables, "delivered_files").where(
        F.col("file_path").startswith("signs/")
    )
    path = f"{tmp_path}/signs"
    load_sign_archives(archives_df.where(F.col("file_path") < "signs/i"), path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "write_bytes", lambda *_: 1 / 0)
        load_sign_archives(archives_df, path)
    load_sign_archives(archives_df, path)
    # Archives already recorded as loaded are not reopened, including the header-only one.
    table = load_sign_archives(archives_df.withColumn("file_bytes", F.lit(b"")), path)
    assert_same_rows(
        records(table.all_rows()), records(archive_ingest(spark, odd_tables))
    )
    assert all(row["reason"] for row in records(table.quarantined()))


def test_read_folder_includes_empty_files_and_special_names(spark, tmp_path):
    contents = {
        "a b+c%20.png": b"12",
        "empty é#?.png": b"",
        "sub/x=1/c.txt": b"3",
        "sub/none": b"",
    }
    contents |= {"_a.png": b"4", ".b.png": b"5", "_sub/.deeper/a:b*[1].png": b"6"}
    root = tmp_path / "the store"
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    files = collect_by_key(read_folder(spark, f"{root}/"), "file_path")
    assert {
        name: (row["file_bytes"], row["size_bytes"]) for name, row in files.items()
    } == {name: (content, len(content)) for name, content in contents.items()}
    assert read_folder(spark, str(root), recursive=False).count() == 4
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{root}/absent")


def test_missing_key_list_fails_fast(spark, tmp_path):
    (tmp_path / "train.txt").write_text("a.png\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_key_lists(
            spark,
            {"train_val": f"{tmp_path}/train.txt", "test": f"{tmp_path}/test.txt"},
        )


def test_csv_records_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for name, values in {
        "a": range(1, 700),
        "b": range(0),
        "c": range(700, 2001),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["value", *map(str, values)]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_df = read_numbered_csv(session, str(tmp_path), "value bigint", "line_no")
    assert sorted(numbered_df.collect()) == [(value, value) for value in range(1, 2001)]


def test_fleet_csv_round_trip(spark, tables, tmp_path):
    # CSV cannot distinguish an empty string from null.
    cars = [
        {name: None if value == "" else value for name, value in car.items()}
        for car in read_input_rows(tables, "fleet_cars")
    ]
    with open(tmp_path / "cars.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [FLEET_TYPES, *([car[name] for name in FLEET_TYPES] for car in cars)]
        )
    expected = [car | {"row_no": row_no} for row_no, car in enumerate(cars, 1)]
    assert_same_rows(records(read_fleet_csv(spark, str(tmp_path))), expected)


def test_read_fleet_csv_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(
        f"{made_up.FLEET_HEADER.replace('model', 'make')}\n{made_up.car_line()}\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_fleet_csv(spark, str(tmp_path)).collect()
