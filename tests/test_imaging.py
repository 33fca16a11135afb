"""The picture helpers that run inside tasks."""

import struct
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.arrays import rebatch, to_lists, to_matrix
from fitmill.imaging import geometry
from fitmill.imaging.codecs import ImageDecodeError, decode_images
from tests import made_up

SIDES = st.integers(1, 5)
FILTERS = st.lists(st.integers(0, 4), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(SIDES, SIDES, st.sampled_from([1, 3, 4]), FILTERS), max_size=30)
)
def test_png_round_trip_in_mixed_company(layouts):
    pictures = [
        made_up.random_image(seed, *layout[:3]) for seed, layout in enumerate(layouts)
    ]
    files = [
        made_up.png(picture, layout[3], pieces=3)
        for picture, layout in zip(pictures, layouts)
    ]
    for decoded, picture in zip(decode_images(files), pictures, strict=True):
        assert np.array_equal(decoded, picture)


@pytest.mark.parametrize("width", [1, 2, 3, 4])
@pytest.mark.parametrize("top_down", [False, True])
def test_bmp_round_trip(width, top_down):
    picture = made_up.random_image(0, 3, width, 3)
    assert np.array_equal(
        next(decode_images([made_up.bmp(picture, top_down)])), picture
    )


@pytest.mark.parametrize("encode", [made_up.png, made_up.bmp])
def test_a_file_cut_anywhere_is_an_error(encode):
    content = encode(made_up.random_image(0, channels=3))
    assert all(
        isinstance(result, ImageDecodeError)
        for result in decode_images(content[:size] for size in range(len(content)))
    )


def test_a_png_with_any_byte_changed_is_an_error():
    content = made_up.png(made_up.random_image(0))
    # Deliberately corrupted copies.
    damaged = (
        content[:at] + bytes([content[at] ^ 0xFF]) + content[at + 1 :]
        for at in range(len(content))
    )
    assert all(
        isinstance(result, ImageDecodeError) for result in decode_images(damaged)
    )


@pytest.mark.parametrize("size", [(2**31 - 1, 2**31 - 1), (0, 5), (5, 0), (7, 10)])
def test_a_header_that_lies_about_the_size_is_an_error(size):
    content = made_up.png(made_up.random_image(0))
    forged = (
        content[:8]
        + made_up.png_chunk(b"IHDR", struct.pack(">IIBBBBB", *size, 8, 0, 0, 0, 0))
        + content[33:]
    )
    assert isinstance(next(decode_images([forged])), ImageDecodeError)


def test_other_formats_go_to_pillow_if_it_is_there(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    assert isinstance(next(decode_images([b"\xff\xd8"])), ImageDecodeError)
    # A made-up stand-in for Pillow that opens anything as one palette picture.
    opened = SimpleNamespace(
        mode="P", convert=lambda mode: np.ones((2, 5, len(mode)), np.uint8)
    )
    monkeypatch.setitem(
        sys.modules,
        "PIL",
        SimpleNamespace(Image=SimpleNamespace(open=lambda _: opened)),
    )
    assert next(decode_images([b"\xff\xd8"])).shape == (2, 5, 3)


def test_neutral_geometry_changes_nothing():
    planes = made_up.random_image(0, 2, 6, 6).astype(float)
    for same in (
        geometry.resize(planes, 6),
        geometry.rotate(planes, 0),
        geometry.zoom(planes, 1),
        geometry.rotate_nearest(planes, 360),
    ):
        assert np.allclose(same, planes)
    assert np.array_equal(
        geometry.flip_horizontal(geometry.flip_horizontal(planes)), planes
    )
    assert geometry.flip_horizontal(np.array([[1, 2, 3], [4, 5, 6]])).tolist() == [
        [3, 2, 1],
        [6, 5, 4],
    ]


def test_a_quarter_turn_moves_whole_pixels():
    plane = made_up.random_image(0, 5, 5)[:, :, 0]
    assert np.allclose(geometry.rotate(plane, 90), np.rot90(plane))
    assert np.array_equal(geometry.rotate_nearest(plane, 90), np.rot90(plane))


def test_channels_may_be_normalised_apart():
    preparation = geometry.ImagePreprocessor(
        size=2, colour=True, mean=(0.0, 0.5, 1.0), std=(1.0, 0.5, 1.0)
    )
    assert preparation.planes(np.full((1, 1, 1), 255, np.uint8))[:, 0, 0].tolist() == [
        1.0,
        1.0,
        0.0,
    ]


def test_rows_survive_rebatching_and_conversion():
    matrix = np.arange(60).reshape(20, 3)
    batch = pa.record_batch({"values": to_lists(matrix)})
    tables = list(rebatch([batch[:3], batch[3:3], batch[3:]], 8))
    assert [len(table) for table in tables] == [8, 8, 4]
    assert np.array_equal(
        np.concatenate([to_matrix(table["values"], 3) for table in tables]), matrix
    )
