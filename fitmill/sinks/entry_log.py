"""An append-only log of named entries whose write cost is independent of the number of entries."""

import hashlib
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fitmill.storage import Location


class EntryLog:
    """A Parquet table keyed by entry name, so that writes need no directory listing.

    An entry is written to ``<name hash>-<attempt>`` and is committed once ``_finished`` has a matching marker. Nothing
    is overwritten or deleted: the latest committed attempt supersedes the others. Different entries may be
    written concurrently, but each must have a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._markers = self.location / "_finished"

    def append(self, df: DataFrame, entry_name: str) -> DataFrame:
        """Write ``df`` under ``entry_name``, superseding the entry's earlier rows, and return the stored rows."""
        entry_hash = hashlib.sha256(entry_name.encode()).hexdigest()[:32]
        candidate_names = (f"{entry_hash}-{attempt:06d}" for attempt in count())
        attempt_name = next(
            name for name in candidate_names if not (self.location / name).exists()
        )
        path = f"{self.location.path}/{attempt_name}"
        df.write.parquet(path)
        (self._markers / attempt_name).write_bytes(entry_name.encode())
        return self.spark.read.schema(df.schema).parquet(path)

    def exists(self) -> bool:
        return bool(self.paths())

    def paths(self) -> list[str]:
        """Return the path of each entry's latest committed attempt, using a single directory listing.

        All other attempts may be cleaned up.
        """
        committed = (name for name in self._markers.children() if "." not in name)
        latest_by_entry = {name.partition("-")[0]: name for name in committed}
        return [f"{self.location.path}/{name}" for name in latest_by_entry.values()]

    def read(self) -> DataFrame:
        """Read all entries with a merged schema, filling missing columns with null; raises if none is committed."""
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"no finished entry at {self.location.path}")
        return self.spark.read.parquet(*paths, mergeSchema=True)
