"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance 2h if and only if some *variant* is within h bits of both. Each
distinct fingerprint therefore emits all variants within half the radius, and equal variants are grouped.
At radius 4 that is 2,081 variants per fingerprint, so they are shuffled in packed form: one row per
fingerprint and task, which the task expands back into variants one bucket at a time.

A variant is assigned to a task by XOR-folding one half of its bits. Two fingerprints within four bits differ by at
most two in one of the halves, so they share a variant for which each flips at most one bit of that half. A variant
is therefore partitioned by every half in which it has at most one flip, and with 2^t tasks a fingerprint is sent to
at most 2t + 2 of them. No variant is missed, and folding spreads dense near-duplicate clusters over many tasks.

Texts with no words, including nulls, have fingerprint zero and are linked like any other.
Texts are hashed in full regardless of length. Empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fitmill.llm.columns import (
    constant_array,
    map_values,
    unique_column_name,
    sanitize_text,
    with_column_evaluated_once,
)
from fitmill.llm.components import connected_components
from fitmill.llm.lookups import join_lookup
from fitmill.storage import materialise, passing_folder

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16
VARIANTS_PER_BUCKET = 2**18
# This limit applies separately to each of the two fingerprint halves.
VARIANTS_PER_TASK = 2**25
MIN_TASK_BITS = 4
HALF_BITS = 32
# The Bloom filter uses one 64-bit word per duplicate row, up to this cap. Beyond it the false positive rate rises.
MOST_FILTER_WORDS = 2**22


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased, repeated shingles count each time, and a text shorter than a shingle forms one shingle.
    """
    return map_values(
        sanitize_text(text).cast("binary"),
        lambda: partial(_compute_simhash, shingle_words),
        "long",
    )


def group_by_simhash(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each input row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Rows with duplicate keys are each grouped by their own text. ``component_id`` is null only if all its keys are null.
    """
    fingerprints_df = materialise(
        docs_df.select(
            F.col(key).alias("id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints_df, radius).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, unchanged. Ties are broken by row hash.

    Only keys and hashes are materialised and grouped; ``docs_df`` is then read again, so it must be deterministic.
    A size-bounded Bloom filter flags possible duplicates, and only those rows are shuffled for an exact lookup.
    """
    row_key = F.struct(
        F.col(key).alias("id"), F.xxhash64(F.struct("*").cast("string")).alias("tie")
    )
    with passing_folder(docs_df.sparkSession, "prints") as temp_dir:
        fingerprints_df = docs_df.select(
            row_key.alias("row"), fingerprint(text, shingle_words).alias("fingerprint")
        )
        fingerprints_df = materialise(
            fingerprints_df.groupBy("row", "fingerprint").count(), temp_dir
        )
        # A component takes the id of its smallest member, so build ids that sort null keys last.
        members_df = fingerprints_df.select(
            F.struct(F.isnull("row.id").alias("unnamed"), "row", "count").alias("id"),
            "fingerprint",
        )
        is_canonical = (F.col("id") == F.col("component_id")).alias("stays")
        labelled_df = materialise(
            group_fingerprints(members_df, radius).select(
                "id.row", "id.count", is_canonical
            )
        )

    row_key_col, word_col, bits_col = (
        unique_column_name(docs_df, name) for name in ("row", "word", "bits")
    )
    duplicates_df = labelled_df.where("NOT stays OR count > 1").select(
        F.col("row").alias(row_key_col)
    )
    word_index = F.pmod(
        F.col(row_key_col)["tie"],
        F.lit(min(MOST_FILTER_WORDS, max(1, duplicates_df.count()))),
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(row_key_col))
    bloom_filter_df = duplicates_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined_df = with_column_evaluated_once(docs_df, row_key_col, row_key).join(
        F.broadcast(bloom_filter_df), word_index == F.col(word_col), "left"
    )
    maybe_duplicate = F.zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    canonical_keys_df = labelled_df.where("stays").select(
        F.col("row").alias(row_key_col)
    )
    # Use an inner join on unique keys, because a semi join would be pushed below the deduplication aggregate.
    deduplicated_df = (
        joined_df.where(maybe_duplicate)
        .dropDuplicates([row_key_col])
        .join(canonical_keys_df.hint("merge"), row_key_col)
    )
    return (
        joined_df.where(~maybe_duplicate)
        .drop(row_key_col, word_col, bits_col)
        .union(deduplicated_df.drop(row_key_col, word_col, bits_col))
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns."""
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    # A fingerprint that occurs once and has no edges is a singleton component and needs no lookup row.
    non_singletons_df = materialise(
        _with_component_roots(distinct_df, radius).where("linked OR count > 1")
    )
    min_ids_df = non_singletons_df.groupBy(F.col("root").alias("key")).agg(
        F.min("id").alias("id")
    )
    labelled_df = join_lookup(
        non_singletons_df, F.col("root"), min_ids_df, "first", salt=F.col("fingerprint")
    )
    lookup_df = labelled_df.select(F.col("fingerprint").alias("key"), "first.id")
    counts_df = distinct_df.select(F.col("fingerprint").alias("key"), "count")
    grouped_df = join_lookup(
        fingerprints_df,
        F.col("fingerprint"),
        lookup_df,
        "first",
        salt=F.col("id"),
        counts=counts_df,
    )
    return grouped_df.select(
        "id", "fingerprint", F.coalesce("first.id", "id").alias("component_id")
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return edges (``left``, ``right``) giving distinct fingerprints the same components as all pairs within ``radius``."""
    masks = _masks_by_half(radius)
    num_variants = max(1, fingerprints_df.count() * len(masks[0]))
    task_bits = max(
        MIN_TASK_BITS, math.ceil(math.log2(num_variants / VARIANTS_PER_TASK))
    )
    bucket_bits = max(
        1, math.ceil(math.log2(num_variants / VARIANTS_PER_BUCKET)) - task_bits
    )

    def find_task_edges(table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        task = table["task"][0].as_py()
        roots = np.arange(len(fingerprints))
        for variants, source_indices in _iter_variant_buckets(
            fingerprints, masks, task, task_bits, bucket_bits
        ):
            left, right = _find_collision_pairs(variants, source_indices, fingerprints)
            within_radius = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            roots = _find_component_roots(
                len(fingerprints),
                roots[left[within_radius]],
                roots[right[within_radius]],
            )[roots]
        is_non_root = fingerprints[roots] != fingerprints
        return pa.table(
            {
                "left": fingerprints[roots[is_non_root]].view(np.int64),
                "right": fingerprints[is_non_root].view(np.int64),
            }
        )

    def compute_base_task(start: int) -> Column:
        half = F.shiftrightunsigned("fingerprint", start).bitwiseAND(2**HALF_BITS - 1)
        slices = (
            F.shiftright(half, shift).bitwiseAND(2**task_bits - 1)
            for shift in range(0, HALF_BITS, task_bits)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).cast("int")

    # XOR-folding is linear: a variant's task is the fingerprint's base task XOR the fold of the flipped bits.
    base_tasks = F.array(*map(compute_base_task, masks))
    deltas = constant_array(np.unique(_xor_fold(masks[0], 0, task_bits)), "int")
    target_tasks = F.flatten(
        F.transform(
            base_tasks,
            lambda base: F.transform(deltas, lambda delta: base.bitwiseXOR(delta)),
        )
    )
    packed_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array_distinct(target_tasks)).alias("task")
    )
    return (
        packed_df.repartitionById(2**task_bits, "task")
        .groupBy("task")
        .applyInArrow(find_task_edges, "left long, right long")
    )


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    return materialise(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("count")
        )
    )


def _with_component_roots(distinct_df: DataFrame, radius: int) -> DataFrame:
    roots_df = connected_components(
        find_hamming_edges(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = distinct_df.join(roots_df, "fingerprint", "left")
    return joined_df.withColumns(
        {"linked": F.col("root").isNotNull(), "root": F.coalesce("root", "fingerprint")}
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    bit_combinations = (
        positions
        for size in range(radius + 1)
        for positions in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    )


def _masks_by_half(radius: int) -> dict[int, np.ndarray]:
    """Map each half's bit offset to the masks of the variants partitioned by that half."""
    masks = _hamming_ball_masks(math.ceil(radius / 2))
    # Up to radius 2, variants have at most one flipped bit, so a single half covers them all.
    starts = (0, HALF_BITS) if radius > 2 else (0,)
    return {
        start: masks[
            np.bitwise_count(_extract_half(masks, start)) <= math.ceil(radius / 4)
        ]
        for start in starts
    }


def _extract_half(values: np.ndarray, start: int) -> np.ndarray:
    return (values >> start) & (2**HALF_BITS - 1)


def _xor_fold(values: np.ndarray, start: int, bits: int) -> np.ndarray:
    """XOR-fold the half at bit offset ``start`` down to ``bits`` bits."""
    half = _extract_half(values, start)
    return reduce(
        np.bitwise_xor, (half >> shift for shift in range(0, HALF_BITS, bits))
    ) & (2**bits - 1)


def _iter_variant_buckets(
    fingerprints: np.ndarray,
    masks_by_half: dict[int, np.ndarray],
    task: int,
    task_bits: int,
    bucket_bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's variants and their source indices in ``fingerprints``, one bucket at a time.

    The XOR-fold of one half determines the task, and that of the other half determines the bucket.
    """
    for start, masks in masks_by_half.items():
        base_buckets, deltas = (
            _xor_fold(values, start, task_bits) << bucket_bits
            | _xor_fold(values, HALF_BITS - start, bucket_bits)
            for values in (fingerprints, masks)
        )
        sort_order = np.argsort(base_buckets)
        base_buckets = base_buckets[sort_order]
        for bucket in range(task << bucket_bits, (task + 1) << bucket_bits):
            # Each mask maps the fingerprints of exactly one base bucket into this bucket.
            ends = np.searchsorted(base_buckets, deltas ^ bucket, "right")
            counts = ends - np.searchsorted(base_buckets, deltas ^ bucket)
            source_indices = sort_order[
                np.arange(counts.sum()) + np.repeat(ends - np.cumsum(counts), counts)
            ]
            yield fingerprints[source_indices] ^ np.repeat(
                masks, counts
            ), source_indices


def _find_collision_pairs(
    variants: np.ndarray, source_indices: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each source fingerprint of a shared variant to the source nearest that variant.

    If two sources are within the radius via this variant, both are also within the radius of the nearest
    source, so these pairs produce the same connected components as all pairs would.
    """
    sorted_variants = np.sort(variants)
    shared_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    if not len(shared_variants):
        return source_indices[:0], source_indices[:0]
    collisions = np.flatnonzero(pc.is_in(variants, pa.array(shared_variants)))
    flip_masks = variants[collisions] ^ fingerprints[source_indices[collisions]]
    collisions = collisions[
        np.lexsort((flip_masks, np.bitwise_count(flip_masks), variants[collisions]))
    ]
    nearest = collisions[np.searchsorted(variants[collisions], variants[collisions])]
    return np.divmod(
        np.unique(
            source_indices[nearest] * len(fingerprints) + source_indices[collisions]
        ),
        len(fingerprints),
    )


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with its component's smallest index, so a task emits at most one edge per node."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return roots
