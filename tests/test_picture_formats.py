"""Tests for decoding JPEG, TIFF and uncommon PNG and BMP variants (JVM-encoded or hand-built) without Pillow."""

import struct
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx
from fitmill.execution import create_small_dataframe
from fitmill.imaging.headers import find_header_error
from fitmill.operators.picture_formats import ensure_decodable
from fitmill.operators.pictures import decode_greyscale_images, profile_shapes
from fitmill.streaming.xray import score_image_stream
from tests import made_up
from tests.helpers import collect_by_key, records


def make_gradient_image(channels):
    rows, columns = np.mgrid[:40, :33]
    return np.stack([40 + 4 * rows, 200 - 3 * columns, 10 + rows + columns], axis=2)[
        :, :, :channels
    ].astype(np.uint8)


def encode_test_image(spark, pixels, file_format, image_type=None):
    jvm, (height, width, channels) = spark._jvm, pixels.shape
    image_type = image_type or {1: "TYPE_BYTE_GRAY", 3: "TYPE_3BYTE_BGR"}[channels]
    image = jvm.java.awt.image.BufferedImage(
        width, height, getattr(jvm.java.awt.image.BufferedImage, image_type)
    )
    if "BYTE" in image_type:
        image.setData(
            jvm.javax.imageio.ImageIO.read(
                jvm.java.io.ByteArrayInputStream(made_up.png(pixels))
            ).getData()
        )
    output_stream = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, file_format, output_stream)
    return bytes(output_stream.toByteArray())


def make_custom_png(shape, scanlines, colour_type, bits=8, interlaced=0, palette=b""):
    header = made_up.png_chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", *shape[::-1], bits, colour_type, 0, 0, interlaced),
    )
    data = made_up.png_chunk(
        b"IDAT",
        zlib.compress(
            b"".join(b"\0" + line.tobytes() for line in scanlines if line.size)
        ),
    )
    palette_chunk = palette and made_up.png_chunk(b"PLTE", palette)
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + palette_chunk
        + data
        + made_up.png_chunk(b"IEND", b"")
    )


def make_mixed_format_dataset(spark, file_format):
    """Return label and file DataFrames for ten images that alternate between PNG and the given format."""
    images = np.random.default_rng(0).integers(0, 256, (10, 9, 8, 1), np.uint8)
    contents = (
        encode_test_image(spark, image, file_format if index % 2 else "png")
        for index, image in enumerate(images)
    )
    files = [
        (str(index), f"images/{index}.png", content)
        for index, content in enumerate(contents)
    ]
    labels_df = spark.range(10).selectExpr(
        "string(id) AS image_index", "int(id < 5) AS target"
    )
    return labels_df, create_small_dataframe(
        spark, files, "image_index string, file_path string, file_bytes binary"
    )


def test_uncommon_png_and_bmp_variants_decode_to_exact_pixel_values(spark):
    grey = made_up.random_image(0, 11, 13)[:, :, 0]
    # Adam7 interlacing passes as (start row, start column, row step, column step).
    passes = [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ]
    interlaced_lines = [
        line
        for row, col, row_step, col_step in passes
        for line in grey[row::row_step, col::col_step]
    ]
    inverted_palette = np.arange(256, dtype=np.uint8)[::-1].repeat(3).tobytes()
    valid_cases = {
        "plain": (made_up.png(grey[:, :, None]), grey),
        "palette": (
            make_custom_png(grey.shape, grey, 3, palette=inverted_palette),
            255 - grey,
        ),
        "alpha": (
            make_custom_png(grey.shape, np.stack([grey, 255 - grey], axis=2), 4),
            grey,
        ),
        "interlaced": (
            make_custom_png(grey.shape, interlaced_lines, 0, interlaced=1),
            grey,
        ),
        "one bit": (
            make_custom_png(grey.shape, np.packbits(grey > 127, axis=1), 0, bits=1),
            255 * (grey > 127),
        ),
        "grey bmp": (encode_test_image(spark, grey[:, :, None], "bmp"), grey),
        None: (encode_test_image(spark, grey[:, :, None], "tiff"), grey),
    }
    # Deliberately corrupted files.
    corrupt_cases = {
        "cut palette": (
            valid_cases["palette"][0][:-60],
            "damaged or unsupported picture",
        ),
        "cut jpeg": (
            encode_test_image(spark, grey[:, :, None], "jpeg")[:-9],
            "file is cut off",
        ),
        "null": (None, "empty file"),
    }
    contents = [
        (content, name) for name, (content, _) in (valid_cases | corrupt_cases).items()
    ]
    decoded = collect_by_key(
        decode_greyscale_images(
            ensure_decodable(
                create_small_dataframe(spark, contents, "file_bytes binary, row string")
            )
        ),
        "row",
    )
    assert {name: row["grey"] or row["error"] for name, row in decoded.items()} == {
        **{name: pixels.ravel().tolist() for name, (_, pixels) in valid_cases.items()},
        **{name: error for name, (_, error) in corrupt_cases.items()},
    }


def test_ensure_decodable_is_noop_for_common_formats(spark):
    _, images_df = make_mixed_format_dataset(spark, "png")
    assert ensure_decodable(images_df) is images_df


def test_detects_truncated_jpeg_despite_thumbnail_end_marker(spark):
    jpeg = encode_test_image(spark, make_gradient_image(3), "jpeg")
    with_thumbnail = (
        jpeg[:2] + b"\xff\xe1" + struct.pack(">H", len(jpeg) + 2) + jpeg + jpeg[2:]
    )
    assert find_header_error(with_thumbnail + b"trailer") is None
    assert {
        find_header_error(with_thumbnail[:size])
        for size in range(3, len(with_thumbnail))
    } == {"file is cut off"}
