"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Records are ordered by a 64-bit key. A size-weighted sample provides quantile *splitters* that divide the
key space into ranges, whose exact sizes are then computed. A range is *oversized* if it is too large for
one task, or crosses a shard boundary and is too large to assign to either side. Oversized ranges are
resampled and subdivided until none remain. A shard consists of consecutive ranges, and slots are numbered
range by range, so no task has to sort an entire shard.

Only the samples and one row per range are collected; both are bounded by ``most_ranges`` and the number of shards.
"""

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitmill.defaults import SEED
from fitmill.execution import get_task_slots
from fitmill.llm.columns import (
    constant_array,
    partition_point,
    unique_column_name,
    with_column_evaluated_once,
)
from fitmill.storage import materialise, passing_folder

# A record's sort position: its key, and a hash of its id as a tiebreaker.
Position = tuple[int, int]

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Minimum number of subranges per oversized range, and the expected number of samples per subrange.
MIN_PARTS = 16
SAMPLES_PER_PART = 8


@dataclass(frozen=True)
class ShardSettings:
    """``tolerance`` is the allowed relative deviation from the mean shard size; ``range_bytes`` is the target task size.

    If that target would require more than ``most_ranges`` ranges (above 4 TiB by default), ranges grow instead.
    """

    shards: int
    tolerance: float = 0.01
    range_bytes: int = 2**28
    most_ranges: int = 2**15
    seed: int = SEED


def assign_shards(
    df: DataFrame, key: Column, size: Column, row_id: Column, settings: ShardSettings
) -> DataFrame:
    """Add ``shard``, which is non-decreasing in the 64-bit ``key``, and ``slot``, the zero-based index in the shard.

    Shard sizes deviate from the mean by at most the tolerance or the largest record. Records with equal keys stay
    together unless their total size exceeds both, in which case they are split by ``row_id``. Rows with the same key
    and id count as one record and get adjacent slots. Null keys sort first, null or non-positive sizes count as 1,
    and empty input produces an empty result. Some shards may be empty when there are few records.
    """
    if settings.shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(
        F.coalesce(key.cast("long"), F.lit(LOWEST)).alias("key"),
        F.xxhash64(row_id).alias("tie"),
    )
    records_df = df.select(
        position.alias("position"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    with passing_folder(df.sparkSession, "splitters") as temp_dir:
        splitters, range_stats = _find_splitters(
            materialise(records_df, temp_dir), settings
        )

    total_size = sum(stats.size for stats in range_stats)
    num_partitions = max(
        1,
        min(
            len(range_stats),
            max(
                get_task_slots(df.sparkSession),
                math.ceil(total_size / settings.range_bytes),
            ),
        ),
    )
    (shard_ids, slot_offsets, partition_ids), rows_per_shard = (
        [0] * (len(splitters) + 1) for _ in range(3)
    ), Counter()
    for stats, end_offset in zip(
        range_stats, accumulate(stats.size for stats in range_stats)
    ):
        shard_id = shard_ids[stats.range] = (
            (2 * end_offset - stats.size) * settings.shards // (2 * total_size)
        )
        partition_ids[stats.range] = (
            (2 * end_offset - stats.size) * num_partitions // (2 * total_size)
        )
        slot_offsets[stats.range] = rows_per_shard[shard_id]
        rows_per_shard[shard_id] += stats.rows

    position_col, range_col, partition_col = (
        unique_column_name(df, name) for name in ("position", "range", "lane")
    )
    ranged_df = with_column_evaluated_once(df, position_col, position).withColumn(
        range_col, _range_id(F.col(position_col), splitters)
    )
    # Ranges vary in size, so partition by measured size rather than by hash to avoid skew.
    ranged_df = ranged_df.withColumn(
        partition_col, F.get(constant_array(partition_ids, "int"), F.col(range_col))
    ).repartitionById(num_partitions, partition_col)
    index_in_range = (
        F.row_number().over(
            Window.partitionBy(partition_col, range_col).orderBy(position_col)
        )
        - 1
    )
    shard_columns = {
        "shard": F.get(constant_array(shard_ids), F.col(range_col)).cast("int"),
        "slot": F.get(constant_array(slot_offsets), F.col(range_col)) + index_in_range,
    }
    return ranged_df.withColumns(shard_columns).drop(
        position_col, range_col, partition_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    records_df: DataFrame, settings: ShardSettings
) -> tuple[list[Position], list[Row]]:
    """Refine the splitters until no range is oversized, and return them with statistics for each non-empty range."""
    splitters: list[Position] = []
    range_stats = _collect_range_stats(records_df, splitters)
    iteration = 0
    while parts_by_range := _find_oversized_ranges(range_stats, settings):
        samples = _sample_ranges(
            records_df,
            splitters,
            range_stats,
            parts_by_range,
            settings.seed + iteration,
        )
        oversized = [stats for stats in range_stats if stats.range in parts_by_range]
        new_splitters = (
            _compute_quantile_splitters(
                stats, samples.get(stats.range, []), parts_by_range[stats.range]
            )
            for stats in oversized
        )
        splitters = sorted(set(splitters).union(*new_splitters))
        range_stats = _collect_range_stats(records_df, splitters)
        iteration += 1
    return splitters, range_stats


def _range_id(position: Column, splitters: list[Position]) -> Column:
    keys, tiebreakers = (
        constant_array(splitter[field] for splitter in splitters) for field in (0, 1)
    )

    # Compare the arrays separately, because Catalyst would re-zip them at every step of the search.
    def is_at_or_after_splitter(index: Column) -> Column:
        key = F.get(keys, index)
        return (key < position["key"]) | (
            (key == position["key"]) & (F.get(tiebreakers, index) <= position["tie"])
        )

    return partition_point(F.lit(len(splitters)), is_at_or_after_splitter)


def _collect_range_stats(records_df: DataFrame, splitters: list[Position]) -> list[Row]:
    stats_df = records_df.groupBy(
        _range_id(F.col("position"), splitters).alias("range")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        *(F.min(f"position.{field}").alias(f"min_{field}") for field in ("key", "tie")),
        *(F.max(f"position.{field}").alias(f"max_{field}") for field in ("key", "tie")),
    )
    return sorted(stats_df.collect())


def _find_oversized_ranges(
    range_stats: list[Row], settings: ShardSettings
) -> dict[int, int]:
    """Map the id of each oversized range to the number of subranges it needs."""
    total_size = sum(stats.size for stats in range_stats)
    max_record_size = max((stats.largest for stats in range_stats), default=0)
    tolerance_bytes = settings.tolerance * total_size / settings.shards
    max_task_bytes = max(settings.range_bytes, 2 * total_size / settings.most_ranges)
    parts_by_range = {}
    for stats, end_offset in zip(
        range_stats, accumulate(stats.size for stats in range_stats)
    ):
        boundaries_crossed = (end_offset * settings.shards - 1) // total_size - (
            end_offset - stats.size
        ) * settings.shards // total_size
        is_splittable = stats.min_key < stats.max_key or (
            stats.min_tie < stats.max_tie and stats.size > max_record_size
        )
        if is_splittable and (
            stats.size > max_task_bytes
            or (boundaries_crossed and stats.size > tolerance_bytes)
        ):
            parts_for_shards = min(settings.most_ranges, MIN_PARTS * boundaries_crossed)
            parts_by_range[stats.range] = max(
                MIN_PARTS, parts_for_shards, math.ceil(2 * stats.size / max_task_bytes)
            )
    return parts_by_range


def _sample_ranges(
    records_df: DataFrame,
    splitters: list[Position],
    range_stats: list[Row],
    parts_by_range: dict[int, int],
    seed: int,
) -> dict[int, list[Row]]:
    """Sample each oversized range with probability proportional to size. Each sample represents ``weight`` bytes."""
    strides = [0] * (len(splitters) + 1)
    for stats in range_stats:
        if stats.range in parts_by_range:
            strides[stats.range] = math.ceil(
                stats.size / (parts_by_range[stats.range] * SAMPLES_PER_PART)
            )
    ranged_df = with_column_evaluated_once(
        records_df, "range", _range_id(F.col("position"), splitters)
    )
    stride = F.nullif(F.get(constant_array(strides), F.col("range")), F.lit(0))
    sampled_df = ranged_df.where(
        F.pmod(F.xxhash64("position", F.lit(seed)), stride) < F.col("size")
    )
    weight = F.sum(F.greatest("size", stride)).alias("weight")
    weighted_df = sampled_df.groupBy("range", "position.key", "position.tie").agg(
        weight
    )
    return {
        range_id: list(group)
        for range_id, group in groupby(
            sorted(weighted_df.collect()), lambda sample: sample.range
        )
    }


def _compute_quantile_splitters(
    stats: Row, samples: list[Row], num_parts: int
) -> set[Position]:
    """Return splitters at the weighted quantiles of a range's samples, plus its maximum to guarantee a split."""
    cum_weights = list(accumulate(sample.weight for sample in samples))
    quantiles = [
        samples[bisect_left(cum_weights, cum_weights[-1] * part / num_parts)]
        for part in range(1, num_parts)
        if samples
    ]
    if stats.min_key == stats.max_key:
        return {
            (stats.max_key, tiebreaker)
            for tiebreaker in (stats.max_tie, *(sample.tie for sample in quantiles))
        }
    key_counts = Counter(sample.key for sample in quantiles)
    # Isolate each hot key (one that spans several quantiles) in its own range.
    hot_key_bounds = (
        key + 1 for key, count in key_counts.items() if count > 1 and key < HIGHEST
    )
    return {(key, LOWEST) for key in (stats.max_key, *key_counts, *hot_key_bounds)}
