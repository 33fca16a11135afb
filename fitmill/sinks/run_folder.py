"""The output folder of a job run: its tables, settings and scalar metric log."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe
from fitmill.operators.tracking import mask_secrets
from fitmill.sinks.entry_log import EntryLog
from fitmill.sinks.tables import TENSOR_OPTIONS, VersionedTable
from fitmill.storage import Location, create_scratch_folder

SCALAR_TYPES = {
    "title": "string",
    "series": "string",
    "iteration": "bigint",
    "reading": "double",
}
SCALAR_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in SCALAR_TYPES.items()
)


class RunFolder:
    """A file-based experiment tracker that stores everything a job logs as tables in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.path = self.location.path
        self.scalars = EntryLog(spark, f"{self.path}/run_log")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "RunFolder":
        """Create a run folder in scratch space, for callers that only need the job's result."""
        return cls(spark, create_scratch_folder(spark, purpose))

    def __truediv__(self, name: str) -> "RunFolder":
        return RunFolder(self.spark, f"{self.path}/{name}")

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return the named table in this folder, which may not exist yet."""
        return VersionedTable(self.spark, f"{self.path}/{name}", file_format)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a Parquet table and return the stored rows."""
        return self.table(name).replace(df, partition_by)

    def tensor_table(self, name: str) -> VersionedTable:
        """Return a Parquet table tuned for rows that each hold a full image tensor."""
        return VersionedTable(self.spark, f"{self.path}/{name}", options=TENSOR_OPTIONS)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a UTF-8 CSV table with a header and return the stored rows."""
        return self.table(name, "csv").replace(df)

    def log_settings(self, settings: Mapping[str, object]) -> None:
        """Write the job's settings as CSV, with credentials masked."""
        pairs = [
            (name, None if value is None else str(value))
            for name, value in settings.items()
        ]
        self.write_csv(
            "settings",
            mask_secrets(
                create_small_dataframe(
                    self.spark, pairs, "param string, setting string"
                )
            ),
        )

    def log_scalars(self, entry: str, scalars_df: DataFrame) -> DataFrame:
        """Append (title, series, iteration, reading) rows. Logging the same entry again replaces it."""
        typed_df = scalars_df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in SCALAR_TYPES.items()}
        )
        return self.scalars.append(typed_df, entry)

    def log_values(
        self, entry: str, scalars: Iterable[tuple[str, str, int, float | None]]
    ) -> None:
        """Log a small collection of Python tuples with ``log_scalars``."""
        self.log_scalars(
            entry, create_small_dataframe(self.spark, scalars, SCALAR_FIELDS)
        )

    def log_batches(
        self, entry: str, metrics_df: DataFrame, step: Column, *passthrough_cols: str
    ) -> None:
        """Log (phase, metric, reading) rows as one series per phase and metric, indexed by global step."""
        title = F.concat_ws("_", "phase", "metric")
        scalars_df = metrics_df.select(
            *passthrough_cols, title, "metric", step.cast("long"), "reading"
        )
        self.scalars.append(scalars_df.toDF(*passthrough_cols, *SCALAR_TYPES), entry)

    def log_table(self, name: str, df: DataFrame, entry: str = "latest") -> DataFrame:
        """Append rows to a logged table. Logging the same entry again replaces it."""
        return self.table(f"logged_tables/{name}").append(df, entry)

    def is_finished(self) -> bool:
        """Return whether this run is marked complete, so a restart can skip it."""
        return (self.location / "_FINISHED").exists()

    def mark_finished(self) -> None:
        """Write the completion marker for this folder."""
        if not self.is_finished():
            (self.location / "_FINISHED").write_bytes(b"")

    def latest_version(self) -> "RunFolder":
        """Return the highest-numbered ``version_N`` subfolder."""
        return self / f"version_{self._last_version()}"

    def open_version(self) -> "RunFolder":
        """Return the subfolder for the next attempt: the latest version if unfinished, otherwise a new one."""
        latest = self.latest_version()
        return self.new_version() if latest.is_finished() else latest

    def new_version(self) -> "RunFolder":
        """Return the next ``version_N`` subfolder after all existing versions."""
        return (
            self
            / f"version_{self._last_version() + self.latest_version().location.exists()}"
        )

    def _last_version(self) -> int:
        suffixes = [
            name.removeprefix("version_")
            for name in self.location.children()
            if name.startswith("version_")
        ]
        return max(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
        )
