"""Incremental SHA-256 hashing of texts that span multiple rows."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def with_running_sha256(
    df: DataFrame, key_col: str, order_col: str, text_col: str, separator: str
) -> DataFrame:
    """Replace ``text_col`` with ``sha256``, the running hex digest of each key's non-null texts, joined in order.

    SHA-256 is sequential, so each key's rows are streamed through one task rather than held in memory together.
    """
    passthrough_schema = df.drop(text_col).schema
    passthrough_cols = passthrough_schema.names
    separator_bytes = separator.encode()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, current_key, prefix = None, None, b""
        for batch in batches:
            digests = []
            for key, text in zip(
                batch[key_col].to_pylist(),
                batch[text_col].cast(pa.large_binary()).to_pylist(),
            ):
                if hasher is None or key != current_key:
                    hasher = hashlib.sha256()
                    current_key = key
                    prefix = b""
                if text is not None:
                    hasher.update(prefix + text)
                    prefix = separator_bytes
                digests.append(hasher.hexdigest())
            yield batch.select(passthrough_cols).append_column(
                "sha256", pa.array(digests, pa.string())
            )

    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return sorted_df.mapInArrow(
        hash_batches,
        StructType([*passthrough_schema, StructField("sha256", StringType())]),
    )
