"""Group conversation turns into ordered chunks, without collecting a long conversation into a single row."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.columns import sanitize_text
from fitmill.llm.lookups import join_lookup
from fitmill.operators.ranks import BLOCK_COLUMN, with_row_index
from fitmill.storage import materialise

TURNS_PER_CHUNK = 512


class ConversationChunks(NamedTuple):
    """Chunk rows with ``conv_id``, ``piece`` (zero-based chunk index), a ``last`` flag and ordered ``turns``.

    ``whole`` holds single-chunk conversations. ``cut`` holds multi-chunk conversations, or is None if there are none.
    """

    whole: DataFrame
    cut: DataFrame | None


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, replacing a null role or text with an empty string."""
    numeric_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    return turns.select(
        *numeric_cols, *(sanitize_text(name).alias(name) for name in ("role", "text"))
    )


def with_rank(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number per group. Range partitioning sorts large groups across many tasks."""
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    return with_row_index(
        partitioned, group_cols, order_cols, F.col(BLOCK_COLUMN), "rank"
    )


def chunk_conversations(
    df: DataFrame,
    conversations: DataFrame | None = None,
    chunk_size: int = TURNS_PER_CHUNK,
) -> ConversationChunks:
    """Split each conversation into chunks of ``chunk_size`` rows, ordered by the remaining columns with nulls first.

    A ``conv_id`` found only in ``conversations`` gets one empty chunk. Conversations that fit in a single
    chunk are shuffled once.
    """
    if chunk_size < 1:
        raise ValueError("a piece must hold at least one turn")
    turn_counts = df.groupBy(F.col("conv_id").alias("key")).count()
    long_convs = materialise(turn_counts.where(F.col("count") > chunk_size))
    items = df.select("conv_id", F.struct(*df.drop("conv_id").columns).alias("item"))
    if conversations is not None:
        conv_ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        items = items.unionByName(conv_ids, allowMissingColumns=True)

    def collect_turns(chunked: DataFrame) -> DataFrame:
        return chunked.groupBy("conv_id", "piece", "last").agg(
            F.sort_array(F.collect_list("item")).alias("turns")
        )

    single_chunk_cols = {"piece": F.lit(0).cast("long"), "last": F.lit(True)}
    if long_convs.isEmpty():
        return ConversationChunks(
            collect_turns(items.withColumns(single_chunk_cols)), None
        )
    joined = join_lookup(
        items,
        F.col("conv_id"),
        long_convs,
        "long",
        salt=F.col("item"),
        counts=long_convs,
    )
    ranked = with_rank(joined.dropna(subset=["long", "item"]), ["conv_id"], ["item"])
    chunk_index = F.expr(f"rank div {chunk_size}")
    chunked = ranked.withColumns(
        {
            "piece": chunk_index,
            "last": (chunk_index + 1) * chunk_size >= F.col("long.count"),
        }
    )
    return ConversationChunks(
        collect_turns(
            joined.where(F.col("long").isNull()).withColumns(single_chunk_cols)
        ),
        materialise(collect_turns(chunked)),
    )


def join_chunks(chunks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join ``metadata`` to ``chunks`` on ``conv_id`` and ``piece``, using null-safe equality."""
    join_key = F.struct("conv_id", "piece")
    keyed = metadata.withColumn("piece_key", join_key).drop("conv_id", "piece")
    return (
        chunks.withColumn("piece_key", join_key)
        .join(keyed, "piece_key", "left")
        .drop("piece_key")
    )
