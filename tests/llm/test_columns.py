import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fitmill.llm.columns import (
    SLICE_BYTES,
    binary_array,
    bytes_and_offsets,
    slice_batch,
)


def test_slice_size_is_bounded_with_consecutive_long_rows():
    texts = (
        ["short"] * 5000
        + ["x" * (SLICE_BYTES // 4)] * 60
        + [None, "y" * 3 * SLICE_BYTES, ""]
    )
    slices = list(slice_batch(pa.array(texts)))
    assert pa.concat_arrays(slices).equals(pa.array(texts))
    assert all(
        len(batch_slice) == 1 or batch_slice.nbytes <= 2 * SLICE_BYTES
        for batch_slice in slices
    )


@given(st.lists(st.binary()), st.integers(0, 3))
def test_binary_values_round_trip_through_bytes_and_offsets(values, start):
    data, offsets = bytes_and_offsets(pa.array(values, pa.binary()).slice(start))
    assert data.tobytes() == b"".join(values[start:])
    assert binary_array(data, offsets).to_pylist() == values[start:]
