"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree packing.

Each turn is reduced to a 128-bit digest of its role and text before any shuffle. Identical conversations are
deduplicated into one sequence with a count, and the sequences are sorted so that those sharing a prefix form an
interval. Tasks process blocks of sorted sequences and find each prefix's interval with two binary searches over a
sparse table of the LCP array (``lcp_intervals``). Node metrics are differences of cumulative sums over that interval.
A prefix shared by many conversations spans multiple blocks, whose partial aggregates are summed.

Long conversations are split into chunks. Every sequence starts with a *stem*, a digest of the preceding chunks, and
the metrics of a stem's subtree are rolled up into the chunk that precedes it.

Turns are ordered by ``turn`` with nulls first and ties broken by digest; a duplicate row counts as an extra turn.
A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are dropped.
Other columns are ignored. Empty input produces no nodes, not even a root.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.llm.columns import bytes_and_offsets
from fitmill.llm.conversations import (
    TURNS_PER_CHUNK,
    clean_turns,
    chunk_conversations,
    join_chunks,
    with_rank,
)
from fitmill.llm.lcp_intervals import (
    SparseTable,
    find_lcp_intervals,
    compute_lcp_array,
    locate_symbols,
)
from fitmill.llm.lookups import join_lookup
from fitmill.operators.ranks import preceding_rows_window
from fitmill.storage import materialise

SYMBOL_BYTES = 16
SEQUENCES_PER_BLOCK = 2**11
NODE_METRICS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Metrics of the subtree below a chunk's last turn, when the conversation continues in another chunk.
_DESCENDANT_METRICS = ("n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "node_id binary, is_stem boolean, is_open boolean, open_parent binary, conv_id long, depth long, "
    f"parent_conv_id long, {', '.join(f'{name} long' for name in NODE_METRICS)}"
)


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix; ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    A node stores its ``depth`` in turns, the minimum ``conv_id`` sharing the prefix, and the same for its parent.
    ``n_convs`` counts the conversations sharing the prefix and ``n_leaves`` the leaves of its subtree.
    ``saved_tokens`` counts the tokens saved by storing each turn of the subtree once instead of once per conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    piece_turns: int = TURNS_PER_CHUNK,
    block_size: int = SEQUENCES_PER_BLOCK,
) -> PrefixTrie:
    """Build the trie of all conversations. Those listed only in ``conversations`` have no turns and end at the root.

    ``tokens`` is the size of a turn's ``text`` and defaults to its length in UTF-8 bytes. ``piece_turns`` and
    ``block_size`` do not affect the metrics.
    """
    symbol = _digest(F.concat_ws(":", F.octet_length("role"), "role", "text"))
    size = F.zeroifnull(
        (F.octet_length("text") if tokens is None else tokens).cast("long")
    )
    hashed_turns = clean_turns(turns).select(
        "conv_id", "turn", symbol.alias("symbol"), size.alias("size")
    )
    if conversations is not None:
        conversations = conversations.dropna(subset="conv_id")
    unchunked_df, chunked_df = chunk_conversations(
        hashed_turns.dropna(subset="conv_id"), conversations, piece_turns
    )
    sequences = _build_sequences(unchunked_df, F.lit(0), F.lit(0))
    if chunked_df is not None:
        sequences = sequences.unionByName(
            _build_chunked_sequences(chunked_df, piece_turns, block_size)
        )
    sequences = materialise(sequences)
    nodes = (
        _build_nodes(sequences, piece_turns, block_size)
        .where("depth = 0 OR NOT is_stem")
        .drop("is_stem")
    )
    if chunked_df is not None:
        nodes = _with_cross_chunk_parents(nodes, sequences, piece_turns)
    return PrefixTrie(
        nodes,
        sequences.where("last").select(
            "conv_id", _digest(F.col("path")).alias("node_id")
        ),
    )


def _digest(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, SYMBOL_BYTES)


def _build_sequences(chunks: DataFrame, *prefix_hashes: Column) -> DataFrame:
    """Convert each chunk to a ``path`` of symbols and their ``sizes``, prepending a stem built from ``prefix_hashes``."""
    stem = _digest(F.concat_ws(":", "piece", *prefix_hashes))
    return chunks.select(
        *("conv_id", "piece", "last"),
        F.concat(stem, _concat_symbols()).alias("path"),
        F.array_prepend("turns.size", F.lit(0).cast("long")).alias("sizes"),
        *(F.lit(0).cast("long").alias(name) for name in _DESCENDANT_METRICS),
    )


def _concat_symbols() -> Column:
    return F.unhex(
        F.array_join(F.transform("turns.symbol", lambda symbol: F.hex(symbol)), "")
    )


def _build_chunked_sequences(
    chunks: DataFrame, piece_turns: int, block_size: int
) -> DataFrame:
    """Build sequences for long conversations. A stem's metrics roll up to earlier chunks of its minimum ``conv_id``."""
    digest = _digest(
        F.concat(F.col("piece").cast("string").cast("binary"), _concat_symbols())
    )
    half_hashes = (
        F.xxhash64(F.substring(digest, start, SYMBOL_BYTES // 2))
        for start in (1, 1 + SYMBOL_BYTES // 2)
    )
    prefix_hashes = (
        F.zeroifnull(F.bit_xor(h).over(preceding_rows_window(["conv_id"], ["piece"])))
        for h in half_hashes
    )
    sequences = materialise(_build_sequences(chunks, *prefix_hashes))

    stems = _build_nodes(sequences.where("piece > 0"), piece_turns, block_size).where(
        "is_stem"
    )
    stem_metrics = stems.select(
        "conv_id",
        F.expr(f"depth div {piece_turns} - 1").alias("piece"),
        *_DESCENDANT_METRICS,
    )
    chunk_metrics = join_chunks(
        sequences.select("conv_id", "piece"), stem_metrics
    ).fillna(0, list(_DESCENDANT_METRICS))
    window = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    cumulative_df = chunk_metrics.withColumns(
        {name: F.sum(name).over(window) for name in ("n_leaves", "saved_tokens")}
    )
    return join_chunks(sequences.drop(*_DESCENDANT_METRICS), cumulative_df)


def _with_cross_chunk_parents(
    nodes: DataFrame, sequences: DataFrame, piece_turns: int
) -> DataFrame:
    """Link each chunk's first node to the previous chunk's last node, which may have more conversations than the stem."""
    is_chunk_start = F.expr(f"depth > 1 AND (depth - 1) % {piece_turns} = 0")
    children = nodes.where(is_chunk_start).withColumn(
        "piece", F.expr(f"(depth - 1) div {piece_turns} - 1")
    )
    chunk_ends = sequences.where("NOT last").select(
        "conv_id", "piece", _digest(F.col("path")).alias("parent_id")
    )
    parents = materialise(
        nodes.where(f"depth % {piece_turns} = 0").select(
            F.col("node_id").alias("key"), "conv_id"
        )
    )
    joined_df = join_lookup(
        join_chunks(children, chunk_ends),
        F.col("parent_id"),
        parents,
        "parent",
        salt=F.col("node_id"),
    )
    joined_df = joined_df.withColumn("parent_conv_id", F.col("parent.conv_id"))
    return nodes.where(~is_chunk_start).union(joined_df.select(nodes.columns))


def _build_nodes(sequences: DataFrame, piece_turns: int, block_size: int) -> DataFrame:
    distinct_df = sequences.groupBy(
        "path", "sizes", (F.col("piece") * piece_turns).alias("stem_depth")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("last").alias("all_end"),
        *(F.sum(name).alias(name) for name in _DESCENDANT_METRICS),
    )
    # Overlap blocks by one sequence on each side to detect prefixes that cross block boundaries.
    blocks = F.array_distinct(
        F.array(
            *(
                F.expr(f"greatest(rank + {step}, 0) div {block_size}")
                for step in (-1, 0, 1)
            )
        )
    )
    blocks_df = with_rank(distinct_df, [], ["path"]).withColumn(
        "block", F.explode(blocks)
    )
    blocks_df = blocks_df.withColumn("is_own", F.expr(f"block = rank div {block_size}"))
    partial_nodes = materialise(
        blocks_df.groupBy("block").applyInArrow(
            _build_block_nodes, _PARTIAL_NODE_SCHEMA
        )
    )

    cross_block_nodes = partial_nodes.where("is_open").groupBy(
        "node_id", "is_stem", "open_parent", "depth"
    )
    cross_block_nodes = materialise(
        cross_block_nodes.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(n).alias(n) for n in NODE_METRICS),
        )
    )
    local_nodes = partial_nodes.where("NOT is_open")
    unresolved_df = (
        local_nodes.dropna(subset="open_parent")
        .select(cross_block_nodes.columns)
        .union(cross_block_nodes)
    )
    parents = cross_block_nodes.select(F.col("node_id").alias("key"), "conv_id")
    resolved_df = join_lookup(
        unresolved_df, F.col("open_parent"), parents, "parent", salt=F.col("node_id")
    )
    columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        *NODE_METRICS,
        "node_id",
        "is_stem",
    ]
    resolved_df = resolved_df.withColumn(
        "parent_conv_id", F.col("parent.conv_id")
    ).select(columns)
    return (
        local_nodes.where(F.col("open_parent").isNull())
        .select(columns)
        .union(resolved_df)
    )


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Build the nodes of one block. Nodes marked ``is_open`` span multiple blocks and have only partial metrics."""
    block = block.sort_by("rank").combine_chunks()
    owned_idx = np.flatnonzero(block["is_own"].to_numpy())
    if not len(owned_idx):
        return pa.table({})
    data, offsets = bytes_and_offsets(block["path"].chunk(0))
    lcps = compute_lcp_array(data.view(f"V{SYMBOL_BYTES}"), offsets // SYMBOL_BYTES)[
        owned_idx[0] : owned_idx[-1] + 2
    ]
    rows, offsets = (
        block.slice(owned_idx[0], len(owned_idx)),
        offsets[owned_idx[0] : owned_idx[-1] + 2],
    )
    conv_ids, conv_counts, subtree_children, subtree_leaves, subtree_savings = (
        rows[name].to_numpy() for name in ("conv_id", *NODE_METRICS)
    )

    # Every prefix of every sequence is a candidate; only the first sequence in its LCP interval emits the node.
    starts = (offsets - offsets[0]) // SYMBOL_BYTES
    seq_idx, level = locate_symbols(starts)
    left, right = find_lcp_intervals(lcps[1:-1], seq_idx, level + 1)
    starts_before_block = lcps[left] > level
    is_open = starts_before_block | (lcps[right + 1] > level)
    min_conv_ids = SparseTable(conv_ids).least(left, right)

    def sum_over_intervals(values: np.ndarray) -> np.ndarray:
        cumulative = np.append(0, np.cumsum(values))
        return cumulative[right + 1] - cumulative[left]

    token_offsets = np.append(0, np.cumsum(rows["sizes"].chunk(0).flatten().to_numpy()))
    lcp_tokens = token_offsets[starts[:-1] + lcps[:-1]] - token_offsets[starts[:-1]]
    shared_tokens = (
        lcp_tokens
        + (conv_counts - 1) * np.diff(token_offsets[starts])
        + subtree_savings
    )
    ancestor_tokens = token_offsets[:-1] - token_offsets[starts[seq_idx]]
    n_convs = sum_over_intervals(conv_counts)
    # Each conversation except the first saves the tokens it shares with its predecessor, from this node's turn onward.
    saved_tokens = (
        sum_over_intervals(shared_tokens)
        - n_convs * ancestor_tokens
        - np.where(starts_before_block, 0, lcp_tokens[left] - ancestor_tokens)
    )
    n_leaves = sum_over_intervals(
        (rows["all_end"].to_numpy() & (lcps[1:] < np.diff(starts))) + subtree_leaves
    )

    new_node_parents = np.flatnonzero((level > 0) & (level >= lcps[seq_idx])) - 1
    n_children = np.bincount(
        (starts[left] + level)[new_node_parents], minlength=len(seq_idx)
    )
    n_children[starts[1:] - 1] += subtree_children

    def compute_node_ids(candidates: np.ndarray, mask: np.ndarray) -> pa.Array:
        byte_starts = offsets[seq_idx[candidates]]
        spans = zip(
            mask.tolist(),
            byte_starts.tolist(),
            (byte_starts + (level[candidates] + 1) * SYMBOL_BYTES).tolist(),
        )
        digests = [
            hashlib.sha256(data[a:b]).digest()[:SYMBOL_BYTES] if selected else None
            for selected, a, b in spans
        ]
        return pa.array(digests, pa.binary())

    nodes = np.flatnonzero(left == seq_idx)
    is_stem = level[nodes] == 0
    return pa.table(
        {
            "node_id": compute_node_ids(nodes, np.ones(len(nodes), bool)),
            "is_stem": is_stem,
            "is_open": is_open[nodes],
            "open_parent": compute_node_ids(nodes - 1, ~is_stem & is_open[nodes - 1]),
            "conv_id": min_conv_ids[nodes],
            "depth": (rows["stem_depth"].to_numpy()[seq_idx] + level)[nodes],
            "parent_conv_id": pa.array(min_conv_ids[nodes - 1], mask=is_stem),
            **{
                name: metric[nodes]
                for name, metric in zip(
                    NODE_METRICS, (n_convs, n_children, n_leaves, saved_tokens)
                )
            },
        }
    )
