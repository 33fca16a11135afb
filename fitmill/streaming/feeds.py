"""Streaming sources that read from a landing folder or replay a stored table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitmill.execution import SPLIT_BYTES, estimate_input_bytes, get_task_slots
from fitmill.sinks.tables import VersionedTable
from fitmill.sources.tables import SCHEMAS, read_table
from fitmill.storage import Location, create_scratch_folder

MIN_MICRO_BATCHES = 3
# Sort columns that define each table's arrival order.
ARRIVAL_ORDER = {
    "step_outputs": ("logged_at", "output_id"),
    "scalar_reports": ("received_at", "report_id"),
    "metric_log": ("logged_at", "run_id", "line_no"),
    "xray_entries": ("entered_at", "line_no"),
    "xray_files": ("modified_at", "file_path"),
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    folder: str,
    table: str,
    without: Sequence[str] = (),
    staging: str | None = None,
    bytes_per_file: int = 4 * 2**20,
    bytes_per_delivery: int = 128 * 2**30,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches in arrival order, for backfilling a job.

    The rows are copied once to ``staging``, dropping the columns in ``without``. Pass a persistent folder
    if a later application may need to resume the job; the default is scratch space.
    Larger tables produce more micro-batches, averaging at most ``bytes_per_delivery``. Each has one file per task:
    one per ``bytes_per_file`` up to the number of cores, and more if the files would otherwise exceed the split size.
    """
    df = read_table(spark, folder, table).drop(*without)
    num_batches = max(
        MIN_MICRO_BATCHES, math.ceil(estimate_input_bytes(df) / bytes_per_delivery)
    )
    batch_bytes = estimate_input_bytes(df) / num_batches
    files_per_batch = max(
        1,
        min(get_task_slots(spark), math.ceil(batch_bytes / bytes_per_file)),
        math.ceil(batch_bytes / SPLIT_BYTES),
    )
    staged = VersionedTable(spark, staging or create_scratch_folder(spark, "replay"))
    if not staged.exists():
        staged.replace(
            df.repartitionByRange(num_batches * files_per_batch, *ARRIVAL_ORDER[table])
        )
        Location(spark, *staged.paths()).stamp_in_name_order()
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(*staged.paths())
    )
