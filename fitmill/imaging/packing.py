"""Compact binary serialisation of preprocessed image tensors.

Resampled images are smooth, but their floating-point bit patterns are not, so general-purpose compression gains
little. After fixed-point quantisation, neighbouring values can be delta-encoded and the residuals compress well.
"""

import math
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# A quantisation step of 2^-20 keeps the error within 0.0000005. A finer step is used if all magnitudes are below 0.5.
FRACTION_BITS = 20
# At or above this magnitude, float32 resolution is coarser than the quantisation step.
MAX_QUANTIZED_VALUE = 16
# Header fields: the number of stored planes, rows, columns and fraction bits.
_HEADER = "<4I"
# Second-order differences along rows and columns are zero wherever an image is bilinear.
_DIFFERENCE_AXES = (1, 1, 2, 2)


def pack_tensor(values: np.ndarray) -> bytes:
    """Quantise and compress an array of planes, storing only one plane if all are identical.

    Falls back to raw little-endian float32 if the values are too large, non-finite or incompressible.
    """
    planes = values.reshape(-1, *values.shape[-2:])
    if (planes[1:] == planes[0]).all():
        planes = planes[:1]
    if (max_abs := np.abs(planes).max()) < MAX_QUANTIZED_VALUE:
        fraction_bits = FRACTION_BITS - min(0, math.frexp(max(max_abs, 1e-38))[1])
        quantised = np.rint(planes * 2.0**fraction_bits).astype("<i4", order="C")
        for axis in _DIFFERENCE_AXES:
            quantised = np.diff(quantised, axis=axis, prepend=np.int32(0))
        # Zigzag-encode and group bytes by significance (byte shuffle), so that small deltas give long runs of zeros.
        shuffled = (
            ((quantised << 1) ^ (quantised >> 31))
            .reshape(-1, 1)
            .view(np.uint8)
            .T.copy()
        )
        packed = struct.pack(_HEADER, *planes.shape, fraction_bits) + pa.compress(
            shuffled, "zstd", asbytes=True
        )
        if len(packed) < 4 * values.size:
            return packed
    return values.astype("<f4", order="C").tobytes()


def unpack_tensor(tensor: bytes, shape: Sequence[int]) -> np.ndarray:
    """Deserialise a compressed or raw ``tensor`` value into a float32 array."""
    if len(tensor) == 4 * math.prod(shape):
        return np.frombuffer(tensor, "<f4").reshape(shape)
    *stored_shape, fraction_bits = struct.unpack_from(_HEADER, tensor)
    payload = tensor[struct.calcsize(_HEADER) :]
    shuffled = np.frombuffer(
        pa.decompress(payload, 4 * math.prod(stored_shape), "zstd"), np.uint8
    )
    zigzag = np.stack(shuffled.reshape(4, -1), axis=1).view("<u4").reshape(stored_shape)
    quantised = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int32)
    for axis in _DIFFERENCE_AXES:
        quantised = quantised.cumsum(axis, np.int32)
    num_copies = math.prod(shape) // quantised.size
    return np.tile(
        (quantised / 2.0**fraction_bits).astype(np.float32), (num_copies, 1, 1)
    ).reshape(shape)
