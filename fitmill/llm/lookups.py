"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.execution import fits_broadcast
from fitmill.llm.columns import unique_column_name

# A key is hot if it needs more than one salt bucket. Each bucket is sized for at least 1 / MAX_HOT_KEYS
# of all rows, so the number of hot keys stays below this limit regardless of table size.
MAX_HOT_KEYS = 2**16
MIN_ROWS_PER_SALT = 64


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    salt: Column,
    counts: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` and add the matching row as a struct column, or null if there is no match.

    ``lookup_df`` must have a unique ``key`` column, and the join is null-safe. The lookup is broadcast if its
    stored size is within the session's threshold. Otherwise a salted join shuffles each side once: the rows of
    a hot key are spread across buckets by ``salt``, and its lookup row is replicated to each bucket. Pass
    ``counts`` (key, count) to avoid recounting the keys.

    Set ``bulky`` if the lookup holds texts or payloads. Their stored size does not bound their in-memory size, so
    such a lookup is never broadcast.
    """
    lookup_key_col, lookup_salt_col, num_buckets_col = (
        unique_column_name(df, name) for name in ("their_key", "their_lane", "lanes")
    )
    value_cols = [name for name in lookup_df.columns if name != "key"]
    packed_df = lookup_df.select(
        F.col("key").alias(lookup_key_col), F.struct(*value_cols).alias(output_col)
    )
    keys_match = join_key.eqNullSafe(F.col(lookup_key_col))
    if not bulky and fits_broadcast(lookup_df):
        return df.join(F.broadcast(packed_df), keys_match, "left").drop(lookup_key_col)

    hot_key_col = unique_column_name(df, "hot_key")
    salt_col = unique_column_name(df, "own_lane")
    if counts is None:
        total_rows = df.count()
        counts = df.groupBy(join_key.alias("key")).count()
    else:
        total_rows = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    rows_per_bucket = max(MIN_ROWS_PER_SALT, total_rows // MAX_HOT_KEYS + 1)
    hot_keys_df = counts.where(F.col("count") > rows_per_bucket).select(
        F.col("key").alias(hot_key_col),
        F.ceil(F.col("count") / rows_per_bucket).alias(num_buckets_col),
    )

    def add_salt(
        side_df: DataFrame, side_key: Column, name: str, bucket: Column
    ) -> DataFrame:
        marked_df = side_df.join(
            F.broadcast(hot_keys_df), side_key.eqNullSafe(F.col(hot_key_col)), "left"
        )
        return marked_df.withColumn(name, bucket).drop(hot_key_col, num_buckets_col)

    num_buckets = F.coalesce(F.col(num_buckets_col), F.lit(1))
    salted_df = add_salt(df, join_key, salt_col, F.pmod(F.xxhash64(salt), num_buckets))
    replicated_df = add_salt(
        packed_df,
        F.col(lookup_key_col),
        lookup_salt_col,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)),
    )
    if bulky:
        replicated_df = replicated_df.hint("merge")
    joined_df = salted_df.join(
        replicated_df, keys_match & (F.col(salt_col) == F.col(lookup_salt_col)), "left"
    )
    return joined_df.drop(lookup_key_col, lookup_salt_col, salt_col)
