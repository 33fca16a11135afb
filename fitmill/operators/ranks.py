"""Skew-resistant row numbers and running totals that avoid processing a whole group in one task.

A plain window sorts each group in a single task. Here each group is range-partitioned into
*blocks*, consecutive ranges of its sort order. Windows run within a block, and a small table of
block totals supplies each block's starting offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitmill.defaults import SEED
from fitmill.execution import fits_broadcast, get_task_slots
from fitmill.functions.numbers import as_column

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 2_000_000
MAX_BLOCKS = 8192
SAMPLES_PER_BLOCK = 16


def range_block(df: DataFrame, value: Column | str) -> Column:
    """Return a block ID that is non-decreasing in ``value`` and splits ``df`` into similarly sized blocks.

    Block boundaries are estimated from a bounded sample. They only affect load balancing: any
    boundaries give the same result.
    """
    value = as_column(value)
    values = df.select(value).dropna()
    count = values.count()
    num_blocks = min(
        MAX_BLOCKS, max(4 * get_task_slots(df.sparkSession), count // ROWS_PER_BLOCK)
    )
    sample = values.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(count, 1)), SEED
    ).collect()
    bounds = [
        bound for (bound,) in sorted(sample)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
    ]
    literals = [
        F.struct(*map(F.lit, bound)) if isinstance(bound, Row) else F.lit(bound)
        for bound in bounds
    ]
    bounds_array = F.array(literals).cast(ArrayType(values.schema[0].dataType))

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            value >= F.get(bounds_array, index + stride - 1), index + stride
        ).otherwise(index)

    # Binary search for the number of boundaries at or below the value.
    strides = [1 << bit for bit in reversed(range(max(1, len(bounds).bit_length())))]
    return F.aggregate(F.lit(strides), F.lit(0), advance_index)


def uniform_block(hash_col: Column | str) -> Column:
    """Map a uniform 64-bit hash to one of 4,096 equal ranges, without sampling the data."""
    return F.shiftright(hash_col, 52)


def epoch_block(epoch: Column | str = "epoch") -> Column:
    """Map epochs to blocks of 2^12, giving at most 2^20 blocks for a 32-bit epoch column."""
    return F.shiftright(epoch, 12)


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    cells_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per ``join_key``, without shuffling a hot key into a single task.

    The lookup is broadcast if its stored size is small. Otherwise the join is salted with
    ``BLOCK_COLUMN``: each lookup row is replicated once per block that contains its key.
    ``cells_from`` is an optional, cheaper DataFrame with the same keys and blocks as ``df``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    salted_keys = (
        (df if cells_from is None else cells_from)
        .select(join_key, BLOCK_COLUMN)
        .distinct()
    )
    return df.join(salted_keys.join(lookup, join_key), [join_key, BLOCK_COLUMN], how)


def with_prefix_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry of ``sum_exprs`` with its exclusive prefix sum within each group.

    ``df`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order_by``, and ``order_by`` must
    be unique within a group.
    """
    block_keys = [*group_keys, BLOCK_COLUMN]
    block_totals = df.groupBy(block_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    preceding_blocks = preceding_rows_window(group_keys, [BLOCK_COLUMN])
    offsets = block_totals.withColumns(
        {name: F.sum(name).over(preceding_blocks) for name in sum_exprs}
    )
    # Prepend a row holding the totals of all earlier blocks to each block to avoid a join.
    with_offsets = df.withColumns({**sum_exprs, "_own": F.lit(True)}).unionByName(
        offsets, allowMissingColumns=True
    )
    preceding_rows = preceding_rows_window(
        block_keys, [F.col("_own").asc_nulls_first(), *order_by]
    )
    summed = with_offsets.withColumns(
        {name: F.zeroifnull(F.sum(name).over(preceding_rows)) for name in sum_exprs}
    )
    return summed.where("_own").drop("_own")


def with_row_index(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    index_col: str = "row_index",
) -> DataFrame:
    """Add a consecutive zero-based index within each group; ``block`` must be non-decreasing in ``order_by``."""
    return with_prefix_sums(
        df.withColumn(BLOCK_COLUMN, block), group_keys, order_by, {index_col: F.lit(1)}
    ).drop(BLOCK_COLUMN)


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in the column named by ``place``.

    Spark pushes the limit below the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    return ranked.where(F.col(place) <= n)
