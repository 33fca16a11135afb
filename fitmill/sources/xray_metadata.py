"""Read X-ray metadata CSV files, resolving columns by each file's header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.sources.csv_records import RANGE_BYTES, read_records
from fitmill.sources.tables import SCHEMAS
from fitmill.storage import materialise

# CSV header for each column whose header differs from its name.
COLUMN_HEADERS = {
    "image_index": "Image Index",
    "finding_labels": "Finding Labels",
    "patient_id": "Patient ID",
}
REQUIRED_HEADERS = ("Image Index", "Finding Labels")


def read_xray_entries_csv(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a metadata file of any size, or a folder of them, as the ``xray_entries`` table.

    Raises if a file is missing, empty or truncated inside a quoted field, or lacks the image name or findings column.
    Other columns are null if they are missing or cannot be cast, and unknown columns are ignored. Records
    without a ``line_no`` are numbered by file and position.
    """
    schema = StructType.fromDDL(SCHEMAS["xray_entries"])
    expected_headers = [COLUMN_HEADERS.get(name, name) for name in schema.names]

    def locate_columns(headers: list[str]) -> list[int | None]:
        if missing := [header for header in REQUIRED_HEADERS if header not in headers]:
            raise ValueError(f"no column {' or '.join(map(repr, missing))}")
        return [
            headers.index(header) if header in headers else None
            for header in expected_headers
        ]

    cells = (
        F.nullif(F.get("cells", F.get("positions", index)), F.lit(""))
        for index in range(len(schema))
    )
    columns = {
        field.name: cell.try_cast(field.dataType) for cell, field in zip(cells, schema)
    }
    columns["line_no"] = F.coalesce(columns["line_no"], "row_no")
    return materialise(
        read_records(spark, path, locate_columns, range_bytes)
        .withColumns(columns)
        .select(schema.names)
    )
