"""Versioned output tables that make jobs safe to rerun.

Each write goes to a new ``version=NNNNNN`` folder and becomes visible once its commit file exists. A job
that fails mid-write leaves the previous state readable, and files are never overwritten or deleted.
Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.execution import get_task_slots
from fitmill.operators.ranks import BLOCK_COLUMN, skew_join
from fitmill.storage import Location

VERSION = "version"
COMMIT_FILE = "_commit.json"
KEY_BUCKET = "_key_bucket"
KEY_BUCKETS = 4096
# Standard CSV that preserves text exactly, including surrounding whitespace and line breaks.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep Parquet writer and reader buffers small when individual rows are large.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Min/max statistics would keep two full tensors per row group in writer memory until the file is closed.
TENSOR_OPTIONS = LARGE_ROW_OPTIONS | {
    "parquet.column.statistics.enabled#tensor": False,
    "parquet.enable.dictionary#tensor": False,
}


class _Commit(NamedTuple):
    """A committed write that covers versions from ``since`` to its own and has been compacted ``tier`` times."""

    path: str
    entry: str | None
    schema: dict
    since: int
    tier: int = 0


class VersionedTable:
    """A Parquet or CSV table that supports full replacement and named appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: dict | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else options or {}
        self._commits: dict[str, _Commit] = {}

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._write(df, None, partition_by)

    def append(
        self, df: DataFrame, entry: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` and return the newly stored rows.

        This supersedes any earlier append with the same ``entry`` name, so named appends are idempotent.
        """
        return self._write(df, entry or self._next_version(), partition_by)

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], max_commits_per_tier: int
    ) -> None:
        """Compact the latest unnamed appends into a next-tier commit whenever a tier exceeds ``max_commits_per_tier``.

        ``merge_fn`` receives their rows in the format of ``read_versions``. Higher tiers are left untouched,
        so write amplification is logarithmic in the number of appends.
        """
        while active := self._live():
            latest = list(
                takewhile(
                    lambda commit: commit.entry and commit.tier == active[0].tier,
                    active,
                )
            )
            if len(latest) <= max(1, max_commits_per_tier):
                return
            compacted_df = merge_fn(self._load(latest))
            self._write(
                compacted_df,
                self._next_version(),
                (),
                since=latest[-1].since,
                tier=latest[0].tier + 1,
            )

    def exists(self) -> bool:
        return bool(self._live())

    def paths(self) -> list[str]:
        """Return the active version folders, newest first. All other versions are safe to delete."""
        return [commit.path for commit in self._live()]

    def read(self) -> DataFrame:
        """Read the current rows. Raises ``FileNotFoundError`` if no write has been committed."""
        return self.read_versions().drop(VERSION)

    def read_versions(self) -> DataFrame:
        """Read the current rows, each with the version number of the commit that wrote it."""
        active = self._live()
        if not active:
            raise FileNotFoundError(f"no finished table at {self.location.path}")
        return self._load(active)

    def _write(
        self,
        df: DataFrame,
        entry: str | None,
        partition_by: Sequence[str],
        **compaction: int,
    ) -> DataFrame:
        name = self._next_version()
        target = self.location / name
        df.write.format(self.file_format).options(**self._options).partitionBy(
            *partition_by
        ).save(target.path)
        metadata = {"entry": entry, "schema": df.schema.jsonValue(), **compaction}
        (target / COMMIT_FILE).write_bytes(json.dumps(metadata).encode())
        return self._load([self._commit(name)]).drop(VERSION)

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(commits[0].schema).add(VERSION, "long")
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.location.path, **self._options
        )
        return (
            reader.schema(schema)
            .load([commit.path for commit in commits])
            .select(schema.names)
        )

    def _versions(self) -> list[int]:
        return sorted(
            _parse_version(name)
            for name in self.location.children()
            if name.startswith(f"{VERSION}=")
        )

    def _next_version(self) -> str:
        return _version_folder_name(max(self._versions(), default=0) + 1)

    def _commit(self, name: str) -> _Commit | None:
        if name not in self._commits:
            commit_file = self.location / f"{name}/{COMMIT_FILE}"
            if commit_file.exists():
                metadata = {"since": _parse_version(name)} | json.loads(
                    commit_file.read_bytes()
                )
                self._commits[name] = _Commit(
                    f"{self.location.path}/{name}", **metadata
                )
        return self._commits.get(name)

    def _live(self) -> list[_Commit]:
        """Return the latest commit per entry back to the last replacement, skipping those superseded by compaction."""
        latest_by_entry: dict[str | None, _Commit] = {}
        min_covered_version = math.inf
        for version in reversed(self._versions()):
            if version < min_covered_version and (
                commit := self._commit(_version_folder_name(version))
            ):
                latest_by_entry.setdefault(commit.entry, commit)
                min_covered_version = commit.since
                if commit.entry is None:
                    break
        return list(latest_by_entry.values())


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    An upsert writes only the incoming batch, so its cost does not grow with the table. Reads deduplicate
    by key, keeping the row with the highest ``precedence``. Without a precedence, the most recently
    upserted row is kept, and keys must be unique within a batch.

    Once more than ``compact_after`` batches accumulate, they are compacted into one, and likewise for each higher
    tier. Compacted data is sorted by a hash bucket of the first key, so ``read_for`` can skip most of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Column | str | None = None,
        compact_after: int = 32,
    ):
        self._table = VersionedTable(spark, path)
        self.keys = list(keys)
        self.precedence = precedence
        self.compact_after = compact_after

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch and return its stored rows. The operation is idempotent."""
        batch_df = batch_df if self.precedence is None else self._winners(batch_df)
        stored_df = self._table.append(batch_df.withColumn(KEY_BUCKET, self._bucket()))
        self._table.compact(self._folded, self.compact_after)
        return stored_df.drop(KEY_BUCKET)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the current rows, deduplicated by key."""
        return self._winners(self._table.read_versions())

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read current rows whose non-null first key occurs in an upserted batch, scanning only their buckets."""
        keys_df = batch_df.select(self.keys[0]).distinct()
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = self._table.read_versions().where(F.col(KEY_BUCKET).isin(buckets))
        salted_df = pruned_df.withColumn(
            BLOCK_COLUMN,
            F.pmod(
                F.xxhash64(*self.keys), F.lit(get_task_slots(batch_df.sparkSession))
            ),
        )
        return self._winners(
            skew_join(salted_df, keys_df, self.keys[0]).drop(BLOCK_COLUMN)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), F.lit(KEY_BUCKETS))

    def _folded(self, batches_df: DataFrame) -> DataFrame:
        deduplicated_df = self._winners(batches_df).withColumn(
            KEY_BUCKET, self._bucket()
        )
        return deduplicated_df.orderBy(KEY_BUCKET, *self.keys)

    def _winners(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            [
                name
                for name in df.columns
                if name not in (*self.keys, VERSION, KEY_BUCKET)
            ]
        )
        top_record = F.max_by(
            values, VERSION if self.precedence is None else self.precedence
        )
        return (
            df.groupBy(self.keys)
            .agg(top_record.alias("winner"))
            .select(*self.keys, "winner.*")
        )


def _version_folder_name(version: int) -> str:
    return f"{VERSION}={version:06d}"


def _parse_version(folder_name: str) -> int:
    return int(folder_name.removeprefix(f"{VERSION}="))
