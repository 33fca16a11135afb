"""Separate large groups from small ones, so that only large groups incur the overhead of skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe

# Hashing groups into buckets bounds what is collected and broadcast, regardless of key cardinality.
HASH_BUCKETS = 2**20


def split_by_group_size(
    df: DataFrame,
    group_keys: Sequence[str],
    max_rows: int,
    num_buckets: int = HASH_BUCKETS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (None if there are none).

    Only the keys are scanned and counted; the rows themselves are not shuffled. A group is never split
    across the two results, and null keys are treated like any other value. A small group that shares a
    hash bucket with a large group is returned with the large groups.
    """
    bucket = F.pmod(F.xxhash64(F.lit(0), *group_keys), F.lit(num_buckets))
    large_groups = (
        df.groupBy(*group_keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > max_rows)
    )
    (large_buckets,) = large_groups.agg(F.collect_set(bucket)).first()
    if not large_buckets:
        return df, None
    lookup = F.broadcast(
        create_small_dataframe(df.sparkSession, zip(large_buckets), "_mark bigint")
    )
    join_condition = bucket == F.col("_mark")
    return df.join(lookup, join_condition, "left_anti"), df.join(
        lookup, join_condition, "left_semi"
    )
