"""Tests for converting fixed-width rows between Arrow and NumPy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fitmill.arrays import to_binary_array, to_matrix


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize("rows", [slice(None), slice(2, 5), slice(0)])
def test_binary_array_round_trip(kind, rows):
    matrix = np.arange(21, dtype=np.uint8).reshape(3, 7).T
    assert np.array_equal(
        to_matrix(to_binary_array(matrix).cast(kind)[rows], 3), matrix[rows]
    )


def test_to_matrix_does_not_allocate_python_objects_per_row():
    column = pa.array([b"abc"] * 100_000)
    tracemalloc.start()
    matrix = to_matrix(column, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * matrix.nbytes
