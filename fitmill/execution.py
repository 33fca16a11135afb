"""Helpers for partition sizing, caching and running Spark actions concurrently."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default split size: an input with this many bytes per core uses all cores without repartitioning.
SPLIT_BYTES = 128 * 2**20
# Column metadata key that marks a stored table's bucketing column.
BUCKETED = "bucketed"
_UNKNOWN_SIZE = 2**63 - 1
# Above the number of objects the interpreter freezes by itself, and below the number in PySpark's modules.
_GC_FREEZE_THRESHOLD = 10_000
# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_REUSE_BYTES = 31 * 2**20


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return spark._jconf.numShufflePartitions()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of a DataFrame's source tables from file listings; return 0 if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return input_bytes if input_bytes < _UNKNOWN_SIZE else 0


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether the source tables of a filtered or aggregated lookup fit the broadcast join threshold."""
    return (
        0
        < estimate_input_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether the DataFrame still contains its source table's bucketing column."""
    return any(field.metadata.get(BUCKETED) for field in rows.schema)


def repartition_if_small(
    rows: DataFrame, bytes_per_task: int = 32 * 2**10
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row processing.

    Large, bucketed or already repartitioned inputs have enough partitions and are returned without a shuffle.
    """
    task_slots = get_task_slots(rows.sparkSession)
    input_bytes = 0 if rows.isStreaming else estimate_input_bytes(rows)
    if (
        input_bytes <= bytes_per_task
        or input_bytes >= task_slots * SPLIT_BYTES
        or is_bucketed(rows)
        or _is_repartitioned(rows)
    ):
        return rows
    return rows.repartition(min(task_slots, math.ceil(input_bytes / bytes_per_task)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Evenly repartition records extracted from files, so a large file is not parsed by a single task."""
    return df.repartition(
        max(
            get_task_slots(df.sparkSession),
            math.ceil(estimate_input_bytes(df) / SPLIT_BYTES),
        )
    )


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist a DataFrame or RDD for the duration of a ``with`` block; lost partitions are recomputed."""
    # The default RDD storage level would compress the data and decompress it on every pass.
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows to the driver, raising ``ValueError`` instead of truncating if there are more."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], fields: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as job settings or epoch metrics."""
    schema = StructType.fromDDL(fields)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def initialize_worker() -> None:
    """Tune this Python worker for many short tasks. Call from within a task; takes effect once per process.

    Spark runs a full garbage collection between tasks. Scanning the loaded modules takes longer than a short task,
    so they are excluded with ``gc.freeze()``. The allocator also retains freed memory only up to twice the largest
    block freed so far. Without first allocating and freeing a large block, every array would incur new page faults.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
        np.empty(_MALLOC_REUSE_BYTES, np.uint8)


def _is_repartitioned(rows: DataFrame) -> bool:
    repartition_pattern = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.REPARTITION_OPERATION()
    )
    return rows._jdf.queryExecution().analyzed().containsPattern(repartition_pattern)
