"""Tensor type aliases and vectorized conversion of fixed-width rows between Arrow and numpy."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Tensors = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, ...]]


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists or byte strings to a matrix with one row each; null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(column)], column),
            pa.scalar(b"", column.type),
        )
        return np.frombuffer(joined[0].as_py(), np.uint8).reshape(len(column), width)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to an Arrow list array with one flattened list per index of the first axis."""
    offsets = np.arange(len(matrix) + 1) * int(np.prod(matrix.shape[1:]))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix.ravel())
    )


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows; only the last may be smaller."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and len(buffer):
        yield buffer
