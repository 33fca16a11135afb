"""Colour conversion and geometric transforms. *Planes* are arrays whose last two axes are rows and columns."""

from dataclasses import dataclass

import numpy as np

# Red, green and blue luma weights, in thousandths (ITU-R BT.601).
GREY_WEIGHTS = (299, 587, 114)


def to_greyscale(image: np.ndarray) -> np.ndarray:
    """Convert a decoded image to ``height x width`` greyscale, rounding half up and ignoring alpha."""
    if image.shape[2] == 1:
        return image[:, :, 0]
    return ((image[:, :, :3] @ np.array(GREY_WEIGHTS, np.int32) + 500) // 1000).astype(
        np.uint8
    )


def resize(planes: np.ndarray, size: int) -> np.ndarray:
    """Resize to a square using bilinear interpolation, with half-pixel centres and no anti-aliasing."""
    return resize_along(resize_along(planes, size, -1), size, -2)


def resize_along(planes: np.ndarray, size: int, axis: int) -> np.ndarray:
    """Resize along a single axis: columns (axis -1) or rows (axis -2)."""
    return _interpolate_along(
        planes, (np.arange(size) + 0.5) * planes.shape[axis] / size - 0.5, axis
    )


def flip_horizontal(planes: np.ndarray) -> np.ndarray:
    """Flip the planes horizontally."""
    return planes[..., ::-1]


def zoom(planes: np.ndarray, factor: float) -> np.ndarray:
    """Sample each pixel at ``factor`` times its offset from the centre; a factor above 1 zooms out."""
    rows, columns = (
        _centre_offsets(size) * factor + (size - 1) / 2 for size in planes.shape[-2:]
    )
    return _interpolate_along(_interpolate_along(planes, columns, -1), rows, -2)


def rotate(planes: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the centre using bilinear interpolation and edge replication."""
    height, width = planes.shape[-2:]
    rows, columns = _rotated_coordinates(height, width, degrees)
    (top, dy), (left, dx) = _taps(rows, height), _taps(columns, width)
    # Pad by one row and column so that all four interpolation neighbours are in bounds.
    padded = np.zeros((*planes.shape[:-2], height + 1, width + 1))
    padded[..., :height, :width] = planes
    flat = padded.reshape(*planes.shape[:-2], -1)
    top_left = top * (width + 1) + left
    neighbours = [
        flat[..., shift:].take(top_left, axis=-1, mode="clip")
        for shift in (0, 1, width + 1, width + 2)
    ]
    return _lerp(
        _lerp(neighbours[0], neighbours[1], dx),
        _lerp(neighbours[2], neighbours[3], dx),
        dy,
    )


def rotate_nearest(planes: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the centre using nearest-neighbour sampling, filling out-of-bounds pixels with 0."""
    height, width = planes.shape[-2:]
    rows, columns = (
        np.rint(positions).astype(np.intp)
        for positions in _rotated_coordinates(height, width, degrees)
    )
    in_bounds = (rows >= 0) & (rows < height) & (columns >= 0) & (columns < width)
    return planes[..., rows * in_bounds, columns * in_bounds] * in_bounds


@dataclass(frozen=True)
class ImagePreprocessor:
    """Converts a decoded image to a square model input, normalised as ``(pixel / 255 - mean) / std``.

    ``mean`` and ``std`` are scalars or per-channel values. Models are saved with their
    preprocessor, so that scoring applies the same preprocessing as training.
    """

    size: int = 224
    colour: bool = False
    mean: float | tuple[float, ...] = 0.0
    std: float | tuple[float, ...] = 1.0

    def planes(
        self,
        image: np.ndarray,
        flip: bool = False,
        angle: float = 0.0,
        zoom_factor: float = 1.0,
    ) -> np.ndarray:
        """Normalise and resize, then optionally flip, rotate and zoom. A single plane is not expanded to three."""
        # Every geometric transform is a weighted mean of pixels, so it commutes with normalisation.
        planes = resize(self.normalised(image), self.size)
        if flip:
            planes = flip_horizontal(planes)
        if angle:
            planes = rotate(planes, angle)
        return planes if zoom_factor == 1 else zoom(planes, zoom_factor)

    def normalised(self, image: np.ndarray) -> np.ndarray:
        """Return the normalised planes at the image's original resolution."""
        pixels = (
            image[:, :, :3].transpose(2, 0, 1)
            if self.colour
            else to_greyscale(image)[None]
        )
        return (pixels / 255 - np.reshape(self.mean, (-1, 1, 1))) / np.reshape(
            self.std, (-1, 1, 1)
        )

    @property
    def shape(self) -> tuple[int, int, int]:
        """The full model input shape, as ``(channels, rows, columns)``."""
        return (3 if self.colour else 1, self.size, self.size)


def _centre_offsets(size: int) -> np.ndarray:
    return np.arange(size) - (size - 1) / 2


def _rotated_coordinates(
    height: int, width: int, degrees: float
) -> tuple[np.ndarray, np.ndarray]:
    x = _centre_offsets(width)
    y = _centre_offsets(height)[:, None]
    sin = np.sin(np.radians(degrees))
    cos = np.cos(np.radians(degrees))
    return x * sin + (y * cos + (height - 1) / 2), x * cos + ((width - 1) / 2 - y * sin)


def _taps(positions: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Clamp positions to the image bounds and split them into pixel indexes and fractional offsets."""
    clamped = positions.clip(0, size - 1)
    indexes = clamped.astype(np.intp)
    clamped -= indexes
    return indexes, clamped


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Compute ``start + (end - start) * weight`` in place, overwriting ``end``."""
    end -= start
    end *= weight
    end += start
    return end


def _interpolate_along(
    planes: np.ndarray, positions: np.ndarray, axis: int
) -> np.ndarray:
    planes = np.asarray(planes, np.float64)
    indexes, weights = _taps(positions, planes.shape[axis])
    neighbours = (planes.take(indexes + shift, axis, mode="clip") for shift in (0, 1))
    return _lerp(*neighbours, weights if axis == -1 else weights[:, None])
