"""Parse per-run metric CSV files with differing headers into one typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from fitmill.execution import repartition_if_small
from fitmill.functions.numbers import DECIMAL_PATTERN, parse_number
from fitmill.sources.records import with_typed_cells
from fitmill.sources.tables import METRIC_FIELDS

# Non-finite metric values logged by a diverged run.
NON_FINITE_WORDS = ("nan", "inf", "-inf")


def parse_metric_files(runs: DataFrame) -> DataFrame:
    """Parse each run's ``metrics_csv`` into one row per non-empty line after the header.

    Columns are resolved by name; missing ones are null. A malformed line has the ``status``
    'bad_line', null values, a ``reason`` and its original text in ``raw``.
    """
    schema = StructType.fromDDL(f"epoch int, step bigint, {METRIC_FIELDS}")
    files = runs.where(F.col("metrics_csv") != "").select(
        "run_id", F.split("metrics_csv", r"\r?\n").alias("lines")
    )
    body = F.array_remove(F.slice("lines", 2, F.size("lines")), "")
    lines = (
        files.withColumn("header", F.split(F.col("lines")[0], ","))
        .select(
            "run_id",
            F.size("header").alias("width"),
            F.array(
                [
                    F.array_position("header", name).cast("int") - 1
                    for name in schema.names
                ]
            ).alias("places"),
            body.alias("body"),
        )
        .select(
            "run_id", "width", "places", F.posexplode("body").alias("position", "raw")
        )
    )
    lines = repartition_if_small(lines, bytes_per_task=2**18).withColumn(
        "cells", F.split("raw", ",")
    )

    cells = [F.get("cells", F.col("places")[index]) for index in range(len(schema))]
    record_error = F.when(
        F.size("cells") != F.col("width"), "field count differs from the header"
    )
    return with_typed_cells(lines, schema, cells, record_error, _parse_cell).select(
        "run_id",
        (F.col("position").cast("long") + 1).alias("line_no"),
        F.when(F.col("reason").isNull(), "ok").otherwise("bad_line").alias("status"),
        *schema.names,
        "reason",
        "raw",
    )


def _parse_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return F.when(
            cell.isin(*NON_FINITE_WORDS) | cell.rlike(DECIMAL_PATTERN),
            cell.try_cast(data_type),
        )
    return parse_number(cell, data_type)
