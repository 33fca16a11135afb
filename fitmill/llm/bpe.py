"""Byte-level BPE encoding and decoding of full texts, without a shuffle.

Rows are processed independently, so duplicates are preserved and empty input returns an empty result.
Null or empty text has no tokens, and long texts are never truncated. With the default pattern they are encoded in
chunks, so only a long run without whitespace needs much more memory than the text and its tokens.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.columns import (
    SLICE_BYTES,
    binary_array,
    map_slices,
    unique_column_name,
    sanitize_text,
)
from fitmill.llm.pieces import SPLIT_PATTERN, pretokenize, chunk_text
from fitmill.llm.transducers import BytesToTokens, TokensToText


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, which are also the token ids, plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError(
                "the split pattern must not capture; write its groups as (?:...)"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Tokenizer:
    """Encodes and decodes Arrow arrays within a Spark task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.pattern = pattern
        self.spellings = pa.array(ranks.keys(), pa.large_binary())
        self.single_tokens = pa.array(
            ([token_id] for token_id in ranks.values()), pa.large_list(pa.int32())
        )
        self.encoder = BytesToTokens(ranks)
        self.decoder = TokensToText(ranks)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text. Pre-tokens are deduplicated before running the transducer."""
        if not self._is_one_long_text(texts):
            return self._encode_at_once(texts)
        tokens = pa.concat_arrays(
            [self._encode_at_once(chunk).values for chunk in _chunk_text_array(texts)]
        )
        return pa.LargeListArray.from_arrays([0, len(tokens)], tokens)

    def decode(self, token_lists: pa.Array) -> pa.Array:
        return self.decoder.run(token_lists)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        if not self._is_one_long_text(texts):
            return self._round_trip_at_once(texts)
        parts = pa.concat_arrays(
            [self._round_trip_at_once(chunk) for chunk in _chunk_text_array(texts)]
        )
        field_lists = (
            pa.ListArray.from_arrays([0, len(parts)], field)
            for field in parts.flatten()
        )
        joined = [
            pc.binary_join(values, pa.scalar("", values.type.value_type))
            for values in field_lists
        ]
        return pa.StructArray.from_arrays(joined, fields=list(parts.type))

    def _is_one_long_text(self, texts: pa.Array) -> bool:
        return (
            len(texts) == 1
            and texts.nbytes > SLICE_BYTES
            and self.pattern == SPLIT_PATTERN
        )

    def _encode_at_once(self, texts: pa.Array) -> pa.LargeListArray:
        pretokens = pretokenize(texts, self.pattern)
        distinct = pretokens.values.dictionary_encode()
        # A pre-token found in the vocabulary maps directly to that token, even if no merge produces it.
        exact_matches = self.single_tokens.take(
            pc.index_in(distinct.dictionary, self.spellings)
        )
        tokens = pc.coalesce(exact_matches, self.encoder.run(distinct.dictionary)).take(
            distinct.indices
        )
        return pa.LargeListArray.from_arrays(
            tokens.offsets.take(pretokens.offsets), tokens.values
        )

    def _round_trip_at_once(self, texts: pa.Array) -> pa.StructArray:
        tokens = self._encode_at_once(texts)
        packed = binary_array(
            tokens.values.to_numpy().astype("<u4"), 4 * tokens.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [packed, self.decode(tokens)], ["token_bytes", "decoded"]
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``. Pre-tokens are encoded independently, with no special-token handling."""
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, vocabulary)
    return docs.withColumn(
        "token_ids",
        map_slices(
            sanitize_text(text_col), lambda: get_tokenizer().encode, "array<int>"
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``. A null list is treated as empty; null or unknown ids and invalid UTF-8 decode to U+FFFD."""
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, vocabulary)
    return df.withColumn(
        "decoded",
        map_slices(F.col(token_ids_col), lambda: get_tokenizer().decode, "string"),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenization is lossless.

    Adds ``token_bytes`` (ids as little-endian 32-bit integers, the format training loaders memory-map) and ``decoded``.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, vocabulary)
    result_col = unique_column_name(docs, "both")
    result = map_slices(
        sanitize_text(text_col),
        lambda: get_tokenizer().round_trip,
        "token_bytes binary, decoded string",
    )
    output_cols = {name: F.col(result_col)[name] for name in ("token_bytes", "decoded")}
    return docs.withColumn(result_col, result).withColumns(output_cols).drop(result_col)


def _chunk_text_array(single_text: pa.Array) -> Iterator[pa.Array]:
    return (
        pa.array([chunk]) for chunk in chunk_text(single_text[0].as_py(), SLICE_BYTES)
    )


def _broadcast_tokenizer(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Tokenizer]:
    """Broadcast a vocabulary and return a getter for its tokenizer.

    Workers cache the broadcast value between tasks, so transducer arcs that are already built get reused.
    """
    broadcast = spark.sparkContext.broadcast(
        {"ranks": vocabulary.ranks, "pattern": vocabulary.pattern}
    )

    def get_tokenizer() -> Tokenizer:
        cache = broadcast.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer(cache["ranks"], cache["pattern"])
        return cache["tokenizer"]

    return get_tokenizer
