"""Validate incoming CSV files, from a folder or a binary column, against an explicit schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.sources.csv_records import require_exact_header, split_records
from fitmill.sources.records import with_typed_cells
from fitmill.sources.tables import FLEET_FIELDS


def parse_csv_deliveries(files: DataFrame, fields: str = FLEET_FIELDS) -> DataFrame:
    """Return one row per record, with ``file_path``, ``record_no``, ``status``, the typed fields and ``reason``.

    ``status`` is 'ok' or 'bad_record'; a file without the expected header yields a single 'bad_file' row.
    Rejected rows have null fields and keep their original text in ``raw``.
    """
    schema = StructType.fromDDL(fields)
    records_df = split_records(files, require_exact_header(schema.names))
    file_error = F.col("file_fault")
    error = F.coalesce(
        file_error, F.when(F.size("cells") != len(schema), f"not {len(schema)} fields")
    )
    typed_df = with_typed_cells(
        records_df,
        schema,
        [F.get("cells", index) for index in range(len(schema))],
        error,
    )
    status = (
        F.when(F.col("reason").isNull(), "ok")
        .when(file_error.isNull(), "bad_record")
        .otherwise("bad_file")
    )
    return typed_df.select(
        "file_path", "record_no", status.alias("status"), *schema.names, "reason", "raw"
    )
