"""Parse CSV files of any size into numbered records and cells, including multiline quoted fields.

Spark reads a multiline CSV file in one task. This module splits it into byte ranges and reads them in two passes,
without shuffling any records:

1. Scan each range for its record count and final quote state, for both possible initial states: outside and
   inside quotes (see ``csv_ranges``).
2. Use a window over these statistics, one row per range, to propagate the quote state and record count per file.
3. Reread each range with its resolved quote state to extract and number its records.

A file stored in a binary column is already in a single task, which processes its ranges sequentially.
"""

import csv
import io
import math
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.execution import SPLIT_BYTES, repartition_evenly, get_task_slots
from fitmill.operators.ranks import preceding_rows_window
from fitmill.sources.csv_ranges import Lines, read_header
from fitmill.sources.folders import read_files
from fitmill.sources.handles import (
    HANDLE,
    iter_open_files,
    select_file_sources,
    with_handles,
)
from fitmill.storage import materialise

# Maps a file's column names to the positions of the requested columns; raises ValueError for an invalid header.
ColumnLocator = Callable[[list[str]], list[int | None]]

RANGE_BYTES = 8 * 2**20
# A field starts after a comma and ends at the next unquoted comma.
FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
QUOTED_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
UNCLOSED_QUOTE = "a quote is never closed"
_RECORD_FIELDS = "file_path string, record_no long, row_no long, raw string, positions array<int>, file_fault string"
_RANGE_STATS_FIELDS = (
    f"file_path string, {HANDLE} struct<folder: string, name: string>, size_bytes bigint, start bigint, "
    "counts array<bigint>, ends_inside array<int>, header string, positions array<int>, fault string"
)


def split_records(
    files_df: DataFrame, locator: ColumnLocator, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per data record, with a 1-based ``record_no``, ``raw``, ``cells`` and the file's ``positions``.

    An invalid file yields only its header, as record 0 with ``file_fault`` set. A file is invalid if it is
    empty, is not UTF-8, has an unclosed quote, or has a header that ``locator`` rejects.
    """
    if HANDLE in files_df.columns:
        records_df = _read_planned_ranges(
            _plan_ranges(with_handles(files_df), locator, range_bytes), range_bytes
        )
    else:
        records_df = repartition_evenly(
            _split_in_memory_files(files_df, locator, range_bytes)
        )
    return records_df.drop("row_no").withColumn("cells", _split_cells(F.col("raw")))


def read_records(
    spark: SparkSession,
    path: str,
    locator: ColumnLocator,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read a file, folder or glob pattern like ``split_records``, but fail fast on a missing or invalid file.

    ``row_no`` is a 1-based row number across all files, ordered by file name.
    """
    plan_df = _plan_ranges(with_handles(read_files(spark, path)), locator, range_bytes)
    first_range = plan_df.orderBy(F.isnull("file_fault"), "file_path").first()
    if first_range is None:
        raise FileNotFoundError(f"there is no file in {path}")
    if first_range.file_fault:
        raise ValueError(f"{first_range.file_path}: {first_range.file_fault}")
    # Compute each file's row offset: the total record count of the preceding files.
    counts_df = plan_df.groupBy("file_path").agg((F.sum("count") - 1).alias("count"))
    offsets_df = counts_df.select(
        "file_path",
        F.zeroifnull(
            F.sum("count").over(preceding_rows_window([], ["file_path"]))
        ).alias("offset"),
    )
    records_df = _read_planned_ranges(
        plan_df.drop("offset").join(offsets_df, "file_path"), range_bytes
    )
    return records_df.drop("file_fault").withColumn("cells", _split_cells(F.col("raw")))


def require_exact_header(expected_cols: list[str]) -> ColumnLocator:
    """Return a locator that requires the header to match ``expected_cols`` exactly, including order."""

    def validate_header(actual_cols: list[str]) -> list[int | None]:
        if actual_cols != expected_cols:
            raise ValueError("unexpected header")
        return []

    return validate_header


def _plan_ranges(
    files_df: DataFrame, locator: ColumnLocator, range_bytes: int
) -> DataFrame:
    """Return each range's initial quote state (``inside``), record ``count`` and first record number (``first_no``)."""
    schema = to_arrow_schema(StructType.fromDDL(_RANGE_STATS_FIELDS))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                row | _scan_range(file, row["start"], range_bytes, locator)
                for row, file in iter_open_files([batch])
            ]
            yield pa.RecordBatch.from_pylist(stats, schema)

    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges_df = files_df.withColumn("start", F.explode(starts))
    stats_df = _repartition_ranges(ranges_df, range_bytes).mapInArrow(
        scan_ranges, _RANGE_STATS_FIELDS
    )

    # A range preserves, toggles or resets the quote state, so only the toggles since the last reset matter.
    preceding = preceding_rows_window(["file_path"], ["start"])
    file_window = Window.partitionBy("file_path")
    from_outside = F.get("ends_inside", 0)
    from_inside = F.get("ends_inside", 1)
    stats_df = stats_df.withColumn(
        "swaps", F.count_if(from_outside > from_inside).over(preceding)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("swaps")),
        ignorenulls=True,
    ).over(preceding)
    stats_df = stats_df.withColumn(
        "inside", ((F.zeroifnull(last_reset) + F.col("swaps")) % 2).cast("int")
    )
    stats_df = stats_df.withColumn("count", F.get("counts", F.col("inside")))
    has_unclosed_quote = (
        F.max_by(F.get("ends_inside", F.col("inside")), "start").over(file_window) == 1
    )
    first_error = F.min_by("fault", F.when(F.isnotnull("fault"), F.col("start"))).over(
        file_window
    )
    plan_df = stats_df.select(
        *("file_path", HANDLE, "size_bytes", "start", "inside", "count", "header"),
        F.zeroifnull(F.sum("count").over(preceding)).alias("first_no"),
        F.lit(0).alias("offset"),
        F.max("positions").over(file_window).alias("positions"),
        F.coalesce(first_error, F.when(has_unclosed_quote, UNCLOSED_QUOTE)).alias(
            "file_fault"
        ),
    )
    return materialise(plan_df.where(F.isnull("file_fault") | (F.col("start") == 0)))


def _read_planned_ranges(plan_df: DataFrame, range_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_FIELDS))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_range_records(file, row, range_bytes, schema)
            for row, file in iter_open_files(batches)
        )

    return _repartition_ranges(plan_df, range_bytes).mapInArrow(
        read_ranges, _RECORD_FIELDS
    )


def _split_in_memory_files(
    files_df: DataFrame, locator: ColumnLocator, range_bytes: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_FIELDS))

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, file in iter_open_files(batches):
            plan, in_quotes, first_record_no = [], 0, 0
            for start in range(0, max(1, file.seek(0, io.SEEK_END)), range_bytes):
                stats = _scan_range(file, start, range_bytes, locator)
                plan.append(
                    stats
                    | {"start": start, "inside": in_quotes, "first_no": first_record_no}
                )
                in_quotes, first_record_no = (
                    stats["ends_inside"][in_quotes],
                    first_record_no + stats["counts"][in_quotes],
                )
            error = next(
                (split["fault"] for split in plan if split["fault"]),
                UNCLOSED_QUOTE if in_quotes else None,
            )
            file_metadata = row | {
                "offset": 0,
                "positions": plan[0]["positions"],
                "file_fault": error,
            }
            for split in plan[:1] if error else plan:
                yield _read_range_records(
                    file, split | file_metadata, range_bytes, schema
                )

    return select_file_sources(files_df).mapInArrow(split_files, _RECORD_FIELDS)


def _repartition_ranges(ranges_df: DataFrame, range_bytes: int) -> DataFrame:
    range_size = F.least(F.col("size_bytes") - F.col("start"), F.lit(range_bytes))
    count, total_bytes = ranges_df.agg(
        F.count("*"), F.zeroifnull(F.sum(range_size))
    ).first()
    return ranges_df.repartition(
        max(
            1,
            min(count, get_task_slots(ranges_df.sparkSession)),
            math.ceil(total_bytes / SPLIT_BYTES),
        )
    )


def _scan_range(
    file: BinaryIO, start: int, range_bytes: int, locator: ColumnLocator
) -> dict:
    """Return range statistics for both initial quote states (outside, inside). The first range also reads the header."""
    stats = {
        "counts": [0, 0],
        "ends_inside": [0, 0],
        "header": None,
        "positions": None,
        "fault": None,
    }
    try:
        if start == 0:
            stats["header"] = read_header(file)
            if stats["header"] is None:
                raise ValueError("empty file")
            stats["positions"] = locator(next(csv.reader([stats["header"]])))
        lines = Lines.in_range(file, start, range_bytes)
        lines.text.decode()
        stats["counts"] = [lines.count(in_quotes) for in_quotes in (False, True)]
        stats["ends_inside"] = [
            int(lines.ends_inside(in_quotes)) for in_quotes in (False, True)
        ]
    except (ValueError, csv.Error) as error:
        stats["fault"] = (
            "not UTF-8" if isinstance(error, UnicodeDecodeError) else str(error)
        )
    return stats


def _read_range_records(
    file: BinaryIO, split: dict, range_bytes: int, schema: pa.Schema
) -> pa.RecordBatch:
    if split["file_fault"]:
        return pa.RecordBatch.from_pylist(
            [split | {"record_no": 0, "raw": split["header"], "positions": None}],
            schema,
        )
    records = Lines.in_range(file, split["start"], range_bytes).records(
        bool(split["inside"]), file
    )
    record_numbers = split["first_no"] + np.arange(len(records))
    columns = {
        "record_no": record_numbers,
        "row_no": split["offset"] + record_numbers,
        "raw": records,
    }
    for name in ("file_path", "positions", "file_fault"):
        columns[name] = pa.array([split[name]], schema.field(name).type).take(
            np.zeros_like(record_numbers)
        )
    return pa.record_batch(columns, schema=schema)[int(split["first_no"] == 0) :]


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        inner = F.replace(
            F.regexp_extract(cell, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            cell.startswith('"'),
            F.concat(inner, F.regexp_extract(cell, QUOTED_PATTERN, 2)),
        ).otherwise(cell)

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )
