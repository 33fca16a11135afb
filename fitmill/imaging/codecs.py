"""Decoders for 8-bit PNG (grey, RGB, RGBA) and uncompressed 24-bit BMP, detected by signature rather than extension.

For JPEG, TIFF and other PNG and BMP variants, ``operators.picture_formats`` supplies images decoded by the JVM as
raw rasters. Otherwise, these and other formats fall back to Pillow if it is installed on the executors.
"""

import io
import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Raw raster format: height, width and channels as big-endian 32-bit integers, then grey, BGR or BGRA pixel values.
RASTER_SIGNATURE = b"\x89RASTER\n"
# Marks a decoding failure: an error message follows instead of a raster.
ERROR_SIGNATURE = b"\x89FAULT\n"
# Channel count by PNG colour type.
PNG_CHANNELS = {0: 1, 2: 3, 6: 4}
# Images are buffered until they total this many values, then unfiltered as a batch.
VALUES_PER_STACK = 2**22


class ImageDecodeError(ValueError):
    """Raised when the bytes are not a complete image in a supported format."""


class _RawImage(NamedTuple):
    """Pixel data before unfiltering, with each row's PNG filter type."""

    pixels: np.ndarray
    filters: np.ndarray


def decode_images(
    contents: Iterable[bytes], max_bytes: int | None = None
) -> Iterator[np.ndarray | ImageDecodeError]:
    """Yield a ``height x width x channels`` uint8 array or a decoding error for each file, in input order.

    PNGs that would decompress to more than ``max_bytes`` are rejected, so that they cannot exhaust a task's memory.
    """
    batch, num_values = [], 0
    for content in contents:
        try:
            batch.append(_unpack(content, max_bytes or sys.maxsize))
            num_values += batch[-1].pixels.size
        except ImageDecodeError as error:
            batch.append(error.with_traceback(None))
        if num_values >= VALUES_PER_STACK:
            yield from _reconstruct_images(batch)
            batch, num_values = [], 0
    yield from _reconstruct_images(batch)


def _unpack(content: bytes, max_bytes: int) -> _RawImage:
    if not content:
        raise ImageDecodeError("empty file")
    if content.startswith(ERROR_SIGNATURE):
        raise ImageDecodeError(content[len(ERROR_SIGNATURE) :].decode(errors="replace"))
    try:
        if content.startswith(PNG_SIGNATURE):
            return _unpack_png(content, max_bytes)
        if content.startswith(b"BM"):
            return _unpack_bmp(content)
        if content.startswith(RASTER_SIGNATURE):
            return _unpack_raster(content[len(RASTER_SIGNATURE) :])
    except struct.error:
        raise ImageDecodeError("file is cut off") from None
    except zlib.error:
        raise ImageDecodeError("picture data is damaged") from None
    return _unpack_with_pillow(content, "not a PNG or BMP picture")


def _unpack_with_pillow(content: bytes, fallback_reason: str) -> _RawImage:
    try:
        from PIL import Image
    except ImportError:
        raise ImageDecodeError(
            f"{fallback_reason}; other formats need Pillow"
        ) from None
    try:
        image = Image.open(io.BytesIO(content))
        pixels = np.atleast_3d(
            image if image.mode in ("L", "RGB", "RGBA") else image.convert("RGB")
        )
    except Exception as error:
        raise ImageDecodeError(f"{fallback_reason} ({type(error).__name__})") from None
    return _RawImage(pixels, np.zeros(len(pixels), np.uint8))


def _unpack_png(content: bytes, max_bytes: int) -> _RawImage:
    chunks = defaultdict(list)
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        body, checksum = struct.unpack_from(f">{size}sI", content, offset + 8)
        if zlib.crc32(body, zlib.crc32(chunk_type)) != checksum:
            raise ImageDecodeError("wrong checksum")
        chunks[chunk_type].append(body)
        offset += size + 12

    width, height, depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", b"".join(chunks[b"IHDR"])
    )
    if depth != 8 or colour_type not in PNG_CHANNELS or interlaced:
        return _unpack_with_pillow(content, "unsupported kind of PNG")
    expected_bytes = height * (1 + width * PNG_CHANNELS[colour_type])
    if not width or not 0 < expected_bytes <= max_bytes:
        raise ImageDecodeError(f"unsupported size {width}x{height}")
    data = zlib.decompressobj().decompress(b"".join(chunks[b"IDAT"]), expected_bytes)
    if len(data) < expected_bytes:
        raise ImageDecodeError("picture data is incomplete")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    if scanlines[:, 0].max() > 4:
        raise ImageDecodeError("unknown row filter")
    return _RawImage(scanlines[:, 1:].reshape(height, width, -1), scanlines[:, 0])


def _unpack_bmp(content: bytes) -> _RawImage:
    offset, header_size, width, signed_height, _, depth, compression = (
        struct.unpack_from("<IIiiHHI", content, 10)
    )
    if (
        header_size < 40
        or depth != 24
        or compression
        or width <= 0
        or not signed_height
    ):
        return _unpack_with_pillow(content, "unsupported kind of BMP")
    height = abs(signed_height)
    stride = (width * 3 + 3) // 4 * 4
    if len(content) < offset + height * stride:
        raise ImageDecodeError("file is cut off")
    scanlines = np.frombuffer(content, np.uint8, height * stride, offset).reshape(
        height, stride
    )
    rgb = scanlines[:, : width * 3].reshape(height, width, 3)[:, :, ::-1]
    return _RawImage(
        rgb[::-1] if signed_height > 0 else rgb, np.zeros(height, np.uint8)
    )


def _unpack_raster(content: bytes) -> _RawImage:
    height, width, channels = struct.unpack_from(">III", content)
    if (
        channels not in (1, 3, 4)
        or not 0 < height * width * channels == len(content) - 12
    ):
        raise ImageDecodeError("file is cut off")
    pixels = np.frombuffer(content, np.uint8, offset=12).reshape(
        height, width, channels
    )
    return _RawImage(
        pixels if channels == 1 else pixels[:, :, [2, 1, 0, 3][:channels]],
        np.zeros(height, np.uint8),
    )


def _reconstruct_images(
    items: list[_RawImage | ImageDecodeError],
) -> list[np.ndarray | ImageDecodeError]:
    results = list(items)
    indexes_by_shape = defaultdict(list)
    for index, item in enumerate(items):
        if isinstance(item, _RawImage):
            results[index] = item.pixels
            if item.filters.any():
                indexes_by_shape[item.pixels.shape].append(index)
    for indexes in indexes_by_shape.values():
        for index, image in zip(
            indexes, _unfilter([items[index] for index in indexes])
        ):
            results[index] = image
    return results


def _unfilter(images: list[_RawImage]) -> np.ndarray:
    """Reverse the PNG row filters for a batch of images with the same shape.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal is
    reconstructed across all images in one vectorised step.
    """
    height, width, channels = images[0].pixels.shape
    padded = np.zeros((height + 1, width + 1, len(images) * channels), np.int16)
    padded[1:, 1:] = np.concatenate([image.pixels for image in images], axis=2)
    filters = np.stack([image.filters for image in images], axis=1).repeat(
        channels, axis=1
    )
    is_sub, is_up, is_average, is_paeth = (
        (filters == filter_type).astype(np.int16) for filter_type in (1, 2, 3, 4)
    )
    flat = padded.reshape(-1, padded.shape[2])
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        start, stop = diagonal + rows.start * width, diagonal + rows.stop * width
        corner, up, left, curr = (
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        err_left = abs(up - corner)
        err_up = abs(left - corner)
        err_corner = abs(left + up - 2 * corner)
        paeth = np.where(
            err_left <= np.minimum(err_up, err_corner),
            left,
            np.where(err_up <= err_corner, up, corner),
        )
        prediction = (
            is_sub[rows] * left
            + is_up[rows] * up
            + is_average[rows] * ((left + up) >> 1)
        )
        curr[:] = (curr + prediction + is_paeth[rows] * paeth) & 0xFF
    return (
        padded[1:, 1:]
        .reshape(height, width, len(images), channels)
        .transpose(2, 0, 1, 3)
        .astype(np.uint8, order="C")
    )
