"""Column helpers shared by the corpus operators."""

import typing
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitmill.functions.numbers import as_column

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"
# Target number of bytes of an Arrow batch that a task converts to Python objects at once.
SLICE_BYTES = 2**20


def sanitize_text(text: Column | str) -> Column:
    """Return valid UTF-8 text, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def split_words(text: Column | str) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on one character is twice as fast as regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a projected expression into the filters and lambda functions that use it, where it
    would be re-evaluated for every array element. A dummy dependency on the partition id prevents this.
    """
    return df.withColumn(name, F.when(F.spark_partition_id() >= 0, value))


def constant_array(values: Iterable[float], element_type: str = "long") -> Column:
    """Build a constant numeric array that is sent to the JVM in one call, regardless of length."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def partition_point(length: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading indices that satisfy ``predicate`` by binary search. It must be false or null after them."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(predicate(candidate - 1), candidate).otherwise(count)

    top_bit = F.ceil(F.log2(F.greatest(length, F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``. Returns 0 for a null array."""
    return partition_point(
        F.size(sorted_array), lambda index: F.get(sorted_array, index) <= value
    )


def slice_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterable[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of about ``SLICE_BYTES``. Only a single-row slice can exceed twice that size."""
    step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, len(batch), step):
        batch_slice = batch.slice(start, step)
        if len(batch_slice) > 1 and batch_slice.nbytes > 2 * SLICE_BYTES:
            yield from slice_batch(batch_slice)
        else:
            yield batch_slice


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the zero-based offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array over ``data``, with values delimited by byte ``offsets``."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_slices(
    values: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply an Arrow array function to small slices of a column. ``func_factory`` creates it once per task."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def mapped(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield func(batch_slice).cast(arrow_type)
        # Release memory explicitly: the worker outlives its task, and Arrow does not return freed memory while idle.
        batch = batch_slice = None
        pa.default_memory_pool().release_unused()

    return mapped(values)


def map_values(
    values: Column, func_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a Python function to each value, using Arrow batches. ``func_factory`` creates it once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def make_slice_func() -> Callable[[pa.Array], pa.Array]:
        func = func_factory()
        return lambda batch_slice: pa.array(
            list(map(func, batch_slice.to_pylist())), arrow_type
        )

    return map_slices(values, make_slice_func, result_type)
