"""Read flat files as job input tables. All readers fail fast on a missing path."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fitmill.operators.pixels import PIXELS
from fitmill.operators.ranks import preceding_rows_window
from fitmill.sources.csv_records import RANGE_BYTES, require_exact_header, read_records
from fitmill.sources.tables import FLEET_FIELDS
from fitmill.storage import materialise

# Standard quoting with LF or CRLF line endings; a record that does not match the schema fails the job.
STRICT_CSV = {"header": True, "escape": '"', "mode": "FAILFAST"}
# By default, Spark only recognises the spellings NaN and Infinity.
NON_FINITE_SPELLINGS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}


def read_key_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read files with one key per line as (``list_name``, ``line_text``) rows. ``paths`` is keyed by list name."""
    list_dfs = [
        spark.read.text(path).select(
            F.lit(name).alias("list_name"), F.col("value").alias("line_text")
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, list_dfs)


def read_numbered_csv(
    spark: SparkSession, path: str, fields: str, row_number_col: str, **options: object
) -> DataFrame:
    """Read CSV files with a header and one record per line, mapping columns by position and adding a row number.

    ``row_number_col`` starts at 1 and is ordered by file name and position. Numbering does not shuffle
    the records: each split is offset by the record count of the preceding splits.
    """
    records_df = (
        spark.read.schema(fields)
        .options(**(STRICT_CSV | NON_FINITE_SPELLINGS | options))
        .csv(path)
    )
    split_keys = ["_file", "_start"]
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    # Materialise so that the CSV is parsed and validated once and the IDs stay stable across scans.
    indexed_df = materialise(
        records_df.withColumns(metadata_cols | {"_id": F.monotonically_increasing_id()})
    )
    # One row per input split, so the size is bounded by the number of splits Spark plans for the scan.
    splits_df = indexed_df.groupBy(split_keys).agg(
        F.min("_id").alias("first_id"), F.count("*").alias("records")
    )
    offset = (
        F.zeroifnull(F.sum("records").over(preceding_rows_window([], split_keys)))
        - F.col("first_id")
        + 1
    )
    joined_df = indexed_df.join(
        splits_df.select(*split_keys, offset.alias("_shift")), split_keys
    )
    return joined_df.select(
        (F.col("_id") + F.col("_shift")).alias(row_number_col), *records_df.columns
    )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: str,
    row_number_col: str,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read CSV files whose header matches the schema exactly, adding a 1-based ``row_number_col``.

    Each file is read in parallel, even with multiline quoted fields. Empty fields become null. A wrong field
    count or a failed cast raises an error that includes the file path and record number.
    """
    schema = StructType.fromDDL(fields)

    def raise_record_error(reason: str) -> Column:
        return F.raise_error(
            F.format_string(
                "%s, record %d: %s", "file_path", "record_no", F.lit(reason)
            )
        )

    def cast_cell(index: int, field: StructField) -> Column:
        cell = F.get("cells", index)
        error = raise_record_error(
            f"{field.name} is no {field.dataType.simpleString()}"
        )
        return F.when(
            cell != "", F.coalesce(cell.try_cast(field.dataType), error)
        ).alias(field.name)

    records_df = read_records(
        spark, path, require_exact_header(schema.names), range_bytes
    )
    row_no = F.when(F.size("cells") == len(schema), F.col("row_no")).otherwise(
        raise_record_error(f"not {len(schema)} fields")
    )
    return materialise(
        records_df.select(
            row_no.alias(row_number_col), *starmap(cast_cell, enumerate(schema))
        )
    )


def read_fleet_csv(
    spark: SparkSession, path: str, fields: str = FLEET_FIELDS
) -> DataFrame:
    """Read fleet CSV files as the ``fleet_cars`` table, failing if a header does not match the schema."""
    return read_csv(spark, path, fields, "row_no")


def read_sign_csv(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV files with a label and 784 pixel columns, keyed by source set, as the ``sign_images`` table."""
    pixel_cols = [f"pixel{number}" for number in range(1, PIXELS + 1)]
    fields = ", ".join(["label int", *(f"{name} smallint" for name in pixel_cols)])
    source_dfs = [
        read_numbered_csv(spark, path, fields, "line_no", mode="PERMISSIVE").select(
            (F.col("line_no") * len(paths) + index).alias("image_id"),
            F.lit(source_set).alias("source_set"),
            "label",
            F.array(pixel_cols).alias("pixels"),
        )
        for index, (source_set, path) in enumerate(paths.items())
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def read_metric_files(
    spark: SparkSession, path: str, run_pattern: str = r"version_([0-9]+)/"
) -> DataFrame:
    """Read metric CSVs as (``run_id``, ``metrics_csv``) rows, extracting the ID from the path with ``run_pattern``."""
    run_id = F.regexp_extract("_metadata.file_path", run_pattern, 1).try_cast("long")
    valid_id = F.coalesce(
        run_id, F.raise_error(F.concat(F.lit("no run id in "), "_metadata.file_path"))
    )
    return spark.read.text(path, wholetext=True).select(
        valid_id.alias("run_id"), F.col("value").alias("metrics_csv")
    )
