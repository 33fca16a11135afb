"""An image store that can be joined with labels without shuffling image data.

The store is a Parquet table, bucketed by file name in ``image_index``. A join on that column shuffles only the other
side, and each task looks up its bucket's images in a hash table of that bucket's labels.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.execution import (
    BUCKETED,
    SPLIT_BYTES,
    fits_broadcast,
    estimate_input_bytes,
    is_bucketed,
    get_task_slots,
)
from fitmill.functions.paths import file_name
from fitmill.sinks.tables import COMMIT_FILE, LARGE_ROW_OPTIONS, VERSION
from fitmill.sources.handles import HANDLE, read_file_contents
from fitmill.sources.zip_members import MEMBER, read_member_contents
from fitmill.storage import Location, materialise, create_scratch_folder

KEY = "image_index"
# Spark's default limit on buckets per table, and the maximum number of output files per store.
MAX_BUCKETS = 100_000
MOST_FILES = 100_000


class ImageStore:
    """A versioned image table. Each write is a full snapshot, and reads use the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def replace(self, files: DataFrame, buckets: int | None = None) -> DataFrame:
        """Write ``files`` as a new version, by default with one bucket per 128 MiB, and return the stored table.

        Files from a folder or archives are repartitioned by bucket before their contents are read. Contents already
        in a table are written without a shuffle, unless one file per scan task and bucket would exceed the file
        limit, in which case they are shuffled once.
        """
        keyed = (
            files
            if KEY in files.columns
            else files.withColumn(KEY, file_name("file_path"))
        )
        lazy_contents = _lazy_file_contents(files)
        total_bytes = (
            estimate_input_bytes(files)
            if lazy_contents is None
            else files.agg(F.zeroifnull(F.sum("size_bytes"))).first()[0]
        )
        num_splits = max(
            get_task_slots(self.spark), math.ceil(total_bytes / SPLIT_BYTES)
        )
        buckets = buckets or min(num_splits, MAX_BUCKETS)
        if lazy_contents is not None:
            keyed = (
                keyed.drop("file_bytes")
                .repartition(buckets, KEY)
                .withColumn("file_bytes", lazy_contents)
            )
        elif num_splits * buckets > MOST_FILES:
            keyed = keyed.repartition(buckets, KEY)
        output = keyed.drop(HANDLE, MEMBER)

        target = self._version(max(self._numbers(), default=0) + 1)
        with self._passing_name() as table_name:
            writer = output.write.bucketBy(buckets, KEY).options(
                path=target.absolute(), **LARGE_ROW_OPTIONS
            )
            writer.saveAsTable(table_name, "parquet")
        (target / COMMIT_FILE).write_bytes(
            json.dumps({"buckets": buckets, "fields": output.dtypes}).encode()
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the stored files with their ``image_index``; raises if no version is committed."""
        versions = map(self._version, sorted(self._numbers(), reverse=True))
        latest = next(
            (version for version in versions if (version / COMMIT_FILE).exists()), None
        )
        if latest is None:
            raise FileNotFoundError(
                f"no finished picture store at {self.location.path}"
            )
        layout = json.loads((latest / COMMIT_FILE).read_bytes())
        schema_ddl = ", ".join(
            f"`{name.replace('`', '``')}` {data_type}"
            for name, data_type in layout["fields"]
        )
        # Spark reads bucketing metadata only from the catalog. The DataFrame retains it after the table is dropped.
        with self._passing_name() as table_name:
            layout_clause = (
                f"USING parquet CLUSTERED BY ({KEY}) INTO {layout['buckets']} BUCKETS"
            )
            escaped_path = latest.absolute().replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {layout_clause} LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name).withMetadata(KEY, {BUCKETED: True})

    def _numbers(self) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in self.location.children()
            if name.startswith(f"{VERSION}=")
        ]

    def _version(self, version: int) -> Location:
        return self.location / f"{VERSION}={version:06d}"

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a unique name for a temporary external table. It is dropped on exit, leaving its files intact."""
        table_name = f"fitmill_store_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def join_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Join images with their labels on ``image_index``, keeping ``file_bytes`` out of the join's exchanges.

    Small label tables are broadcast; larger ones are shuffled to match the store's buckets. Unbucketed images are
    first written to a scratch store, so use a persistent ``ImageStore`` if they are joined more than once.
    """
    spark = images.sparkSession
    labels = materialise(labels)
    if fits_broadcast(labels):
        return images.join(F.broadcast(labels), KEY)
    if not is_bucketed(images):
        images = ImageStore(spark, create_scratch_folder(spark, "store")).replace(
            images
        )
    return images.join(labels.hint("shuffle_hash"), KEY)


def _lazy_file_contents(files: DataFrame) -> Column | None:
    if MEMBER in files.columns:
        return read_member_contents()
    return read_file_contents() if HANDLE in files.columns else None
