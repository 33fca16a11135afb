"""Order MinHash signatures (Marçais et al., 2019), implemented with built-in Spark functions only.

A text is represented by its k-mers, each tagged with its occurrence index. Every signature slot selects the first
few tagged k-mers under its own random permutation, sorts them by text position, and hashes that tuple. Two texts
match in a slot only if they select the same k-mers with the same occurrence indices in the same order. Similarity
therefore decreases with edit distance, whereas plain MinHash cannot detect moved or repeated passages.

The per-slot permutations are rotations of a single hash ring. Each is still uniformly random, but a text is hashed
and sorted once, and a slot costs one binary search. A hash and its position are packed into one long, so the sorts
run on primitive arrays. This uses about 50 bytes of heap per input byte and requires no shuffle.

Texts too long to process within a row are split into chunks. Their k-mers are indexed in parallel, and only the
first few entries of each slot's ring segment are joined back to the row. Both paths produce the same signature.

k-mers are taken from the UTF-8 bytes. Null text is treated as empty, and a text shorter than k is a single k-mer.
Texts are never truncated. Identical texts and duplicate rows get identical signatures, and hash ties are broken by
k-mer position. Empty input produces an empty result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.columns import (
    constant_array,
    unique_column_name,
    sanitize_text,
    with_column_evaluated_once,
)
from fitmill.llm.lookups import join_lookup
from fitmill.operators.ranks import top_n_per_group, with_row_index
from fitmill.storage import materialise, passing_folder

# Maximum text size that is sorted within a single row, and the chunk size for longer texts.
ROW_BYTES = 2**22
STRETCH_BYTES = 2**19
# An entry packs a k-mer's hash into the upper 32 bits and its position into the lower 32 bits.
_POSITION_BITS = 2**32 - 1
_HASH_BITS = ~_POSITION_BITS
_SEARCH_STEPS = (2, 5, 8, 11, 14, 18)


@dataclass(frozen=True)
class SketchSettings:
    """Signature parameters: ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer_bytes`` bytes."""

    kmer_bytes: int = 12
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_bytes, self.tuple_size, self.slots) < 1:
            raise ValueError("kmer_bytes, tuple_size and slots must be positive")


def with_signature(
    docs: DataFrame,
    text_col: Column | str = "text",
    output_col: str = "signature",
    settings: SketchSettings = SketchSettings(),
    most_bytes: int | None = None,
) -> DataFrame:
    """Add each text's signature as an array of 32-bit integers. Signatures are comparable only with equal settings.

    ``docs`` is first scanned for texts larger than ``ROW_BYTES``. The scan is skipped if ``most_bytes``, a hint for
    the maximum text size, is within that limit. An incorrect hint costs memory but does not affect the signatures.
    """
    return with_signatures(docs, {output_col: text_col}, settings, most_bytes)


def with_signatures(
    docs: DataFrame,
    texts: Mapping[str, Column | str],
    settings: SketchSettings = SketchSettings(),
    most_bytes: int | None = None,
) -> DataFrame:
    """Apply ``with_signature`` to multiple ``texts`` keyed by output column name, such as both sides of a pair.

    A single scan finds the long texts in all columns, and a long text that appears in several is processed once.
    """
    binary_cols = {
        output_col: sanitize_text(text).cast("binary")
        for output_col, text in texts.items()
    }
    rings_df = None
    if binary_cols and (most_bytes is None or most_bytes > ROW_BYTES):
        long_texts = F.array(
            *(
                F.when(F.length(content) > ROW_BYTES, content)
                for content in binary_cols.values()
            )
        )
        rings_df = _thinned_circles(
            docs.select(F.explode(long_texts).alias("data")), settings
        )
    # Write to temporary columns first, because an output may overwrite a text column that is still needed.
    temp_cols = {
        unique_column_name(docs, f"signature_{i}"): output_col
        for i, output_col in enumerate(binary_cols)
    }
    for temp_col, output_col in temp_cols.items():
        docs = _add_signature_column(
            docs, binary_cols[output_col], temp_col, rings_df, settings
        )
    return docs.withColumns(
        {output_col: F.col(temp_col) for temp_col, output_col in temp_cols.items()}
    ).drop(*temp_cols)


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching slots in two signatures, from 0 to 1, or null if either is null."""
    matches = F.filter(
        F.zip_with(signature, other, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return F.array_size(matches) / F.array_size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    hex_slots = F.transform(
        signature,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.lower(F.array_join(hex_slots, ""))


def _add_signature_column(
    docs: DataFrame,
    content: Column,
    output_col: str,
    rings_df: DataFrame | None,
    settings: SketchSettings,
) -> DataFrame:
    entries_col = unique_column_name(docs, "entries")
    lookup_col = unique_column_name(docs, "long")
    is_long = F.length(content) > ROW_BYTES
    ring = F.sort_array(_rehash_duplicates(F.col(entries_col)))
    if rings_df is not None:
        docs = join_lookup(
            docs,
            F.when(is_long, F.xxhash64(content)),
            rings_df,
            lookup_col,
            salt=F.to_json(F.struct("*")),
        )
        content = F.when(is_long, F.lit(b"")).otherwise(content)
        ring = F.coalesce(F.col(lookup_col)["circle"], ring)
    df = with_column_evaluated_once(
        docs, entries_col, F.sort_array(_hash_kmers(content, settings.kmer_bytes))
    )
    df = with_column_evaluated_once(df, entries_col, ring)
    return with_column_evaluated_once(
        df, output_col, _compute_signature_slots(F.col(entries_col), settings)
    ).drop(entries_col, lookup_col)


def _thinned_circles(texts: DataFrame, settings: SketchSettings) -> DataFrame | None:
    """Return the sorted candidate entries for each ``data`` value by its hash (``key``), or None if there is no data."""

    def split_into_chunks(data: Column) -> Column:
        offsets = F.sequence(
            F.lit(0),
            F.greatest(F.length(data) - settings.kmer_bytes, F.lit(0)),
            F.lit(STRETCH_BYTES),
        )
        length = STRETCH_BYTES + settings.kmer_bytes - 1
        return F.transform(
            offsets,
            lambda offset: F.struct(offset, F.substring(data, offset + 1, length)),
        )

    chunks = texts.dropna().select(
        F.xxhash64("data"), F.inline(_bind_once(F.col("data"), split_into_chunks))
    )
    with passing_folder(texts.sparkSession, "stretches") as temp_dir:
        unique_chunks = materialise(
            chunks.toDF("key", "offset", "stretch").dropDuplicates(["key", "offset"]),
            temp_dir,
        )
        if not (num_chunks := unique_chunks.count()):
            return None
        local_entry = F.explode(
            _hash_kmers(F.col("stretch"), settings.kmer_bytes)
        ).alias("own")
        entry = (F.col("own") + F.col("offset")).alias("entry")
        kmers = unique_chunks.repartition(num_chunks, "key", "offset").select(
            "key", "offset", local_entry
        )
        kmers = kmers.select(
            "key", "offset", entry, F.col("own").bitwiseAND(_HASH_BITS).alias("kmer")
        )
        indexed_df = with_row_index(
            kmers, ["key", "kmer"], ["entry"], F.col("offset"), "occurrence"
        )
        rehashed = _rehash_entry(F.col("entry"), F.col("occurrence").cast("int"))
        entries_df = indexed_df.select(
            "key", F.when(F.col("occurrence") > 0, rehashed).otherwise(F.col("entry"))
        )
        # An entry's ring segment is the last slot that starts at or before it.
        segment = F.shiftright(
            (F.shiftright("entry", 32) + 2**31 + 1) * settings.slots - 1, 32
        )
        segmented_df = entries_df.toDF("key", "entry").withColumn("arc", segment)
        candidates_df = top_n_per_group(
            segmented_df, ["key", "arc"], ["entry"], settings.tuple_size
        )
        return materialise(
            candidates_df.groupBy("key").agg(
                F.sort_array(F.collect_list("entry")).alias("circle")
            )
        )


def _hash_kmers(content: Column, size: int) -> Column:
    def build_entries(data: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.greatest(F.length(data) - size + 1, F.lit(1))
        )
        return F.transform(
            positions,
            lambda pos: _pack_entry(F.xxhash64(F.substring(data, pos, size)), pos),
        )

    # Bind the bytes once; a direct column reference would copy them for every k-mer.
    return _bind_once(content, build_entries)


def _rehash_duplicates(sorted_kmers: Column) -> Column:
    """Rehash repeated k-mers with their occurrence index. Once sorted, equal k-mers are adjacent and in text order."""

    def rehash_if_duplicate(entry: Column, index: Column) -> Column:
        kmer_hash = entry.bitwiseAND(_HASH_BITS)
        occurrence = index - _lower_bound(sorted_kmers, kmer_hash, index - 1)
        return F.when(
            F.get(sorted_kmers, index - 1) >= kmer_hash,
            _rehash_entry(entry, occurrence),
        ).otherwise(entry)

    return F.transform(sorted_kmers, rehash_if_duplicate)


def _compute_signature_slots(ring: Column, settings: SketchSettings) -> Column:
    """Hash the ``tuple_size`` entries from each slot's starting point, wrapping around the ring as needed."""

    def hash_tuple(start_index: Column) -> Column:
        selected = F.array(
            *(
                F.get(ring, (start_index + step) % F.size(ring))
                for step in range(settings.tuple_size)
            )
        )
        by_position = F.transform(
            selected,
            lambda x: F.shiftleft(x, 32).bitwiseOR(F.shiftrightunsigned(x, 32)),
        )
        return F.hash(
            F.transform(
                F.sort_array(by_position), lambda swapped: F.shiftleft(swapped, 32)
            )
        )

    starts = constant_array(
        (slot * 2**32 // settings.slots - 2**31) << 32 for slot in range(settings.slots)
    )
    return F.transform(
        F.transform(starts, lambda start: _lower_bound(ring, start, F.size(ring))),
        hash_tuple,
    )


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_BITS).bitwiseOR(position)


def _rehash_entry(entry: Column, occurrence: Column) -> Column:
    return _pack_entry(
        F.xxhash64(entry.bitwiseAND(_HASH_BITS), occurrence),
        entry.bitwiseAND(_POSITION_BITS),
    )


def _lower_bound(sorted_array: Column, target: Column, end: Column) -> Column:
    """Return the index of the first element greater than or equal to ``target``, capped at ``end``.

    Most runs of equal k-mers are very short, so a few initial probes bound the number of binary search steps.
    """

    def is_at_least_target(index: Column) -> Column:
        return F.get(sorted_array, index) >= target

    def step_back(index: Column, stride: Column) -> Column:
        return F.when(is_at_least_target(index - stride), index - stride).otherwise(
            index
        )

    def binary_search(steps: int) -> Column:
        return F.aggregate(
            constant_array((1 << bit for bit in reversed(range(steps))), "int"),
            end,
            step_back,
        )

    result = binary_search(31)
    for steps in reversed(_SEARCH_STEPS):
        result = F.when(is_at_least_target(end - (1 << steps)), result).otherwise(
            binary_search(steps)
        )
    return F.when(is_at_least_target(end - 1), result).otherwise(end)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]
