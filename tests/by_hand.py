"""Naive reference implementations that share no code with the library implementations they check."""

import math
import struct
import zlib
from functools import cache

import numpy as np

from fitmill.plans.xray.sql import LABELLED_DATASET
from tests.helpers import run_sql, read_input_rows


def png_filter_predictor(filter_type, line, prev_line, index, channels):
    """Return the value a PNG scanline filter predicts at the given index."""
    left, upper_left = (
        (line[index - channels], prev_line[index - channels])
        if index >= channels
        else (0, 0)
    )
    up = prev_line[index]
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def decode(content):
    """Decode a PNG or BMP file to a ``height x width x channels`` array, or return None if it is unreadable."""
    if content[:2] == b"BM":
        width, height = struct.unpack_from("<ii", content, 18)
        stride = math.ceil(width * 3 / 4) * 4
        if len(content) < 54 + stride * abs(height):
            return None
        rows = [
            [list(content[54 + y * stride + 3 * x :][2::-1]) for x in range(width)]
            for y in range(abs(height))
        ]
        return np.array(rows[::-1] if height > 0 else rows)
    if content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        return None
    width, height = struct.unpack_from(">II", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[content[25]]
    offset = 8
    compressed = b""
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + size] if chunk_type == b"IDAT" else b""
        )
        offset += size + 12
    lines = [[0] * (width * channels)]
    for filter_type, *line in (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        for index in range(len(line)):
            line[index] = (
                line[index]
                + png_filter_predictor(filter_type, line, lines[-1], index, channels)
            ) % 256
        lines.append(line)
    return np.array(lines[1:]).reshape(height, width, channels)


@cache
def decoded_store(folder):
    """Return every file in the X-ray store, decoded and keyed by path."""
    return {
        row["file_path"]: decode(row["file_bytes"])
        for row in read_input_rows(folder, "xray_files")
    }


def load_training_images(folder):
    """Return the training images keyed by name, with None for unreadable files."""
    paths = {
        path.removeprefix("images/"): path
        for path in decoded_store(folder)
        if path.startswith("images/")
    }
    return {
        name: decoded_store(folder)[path]
        for name, path in paths.items()
        if name.endswith(".png") and "/" not in name
    }


def load_readable_images(folder):
    return {
        name: image
        for name, image in load_training_images(folder).items()
        if image is not None
    }


def targets(folder, list_name):
    rows = run_sql(folder, LABELLED_DATASET).to_pylist()
    return {
        row["image_index"]: row["target"]
        for row in rows
        if row["list_name"] == list_name
    }


def has_image_extension(path):
    extensions = (".jpg", ".jpeg", ".png", ".bmp", ".tiff", ".tif")
    return path.endswith(extensions) or path.endswith(
        tuple(extension.upper() for extension in extensions)
    )


def to_greyscale(image):
    if image.shape[2] == 1:
        return image[:, :, 0]
    return (
        299 * image[:, :, 0] + 587 * image[:, :, 1] + 114 * image[:, :, 2] + 500
    ) // 1000


def sample_bilinear(plane, rows, columns):
    """Sample a plane using bilinear interpolation, clamping coordinates to the edges."""
    rows, columns = np.clip(rows, 0, plane.shape[0] - 1), np.clip(
        columns, 0, plane.shape[1] - 1
    )
    return sum(
        plane[row.astype(int), column.astype(int)] * row_weight * column_weight
        for row, row_weight in (
            (np.floor(rows), 1 - rows % 1),
            (np.ceil(rows), rows % 1),
        )
        for column, column_weight in (
            (np.floor(columns), 1 - columns % 1),
            (np.ceil(columns), columns % 1),
        )
    )


def resize_plane(plane, size=224):
    centres = np.arange(size) + 0.5
    return sample_bilinear(
        plane,
        centres[:, None] * plane.shape[0] / size - 0.5,
        centres * plane.shape[1] / size - 0.5,
    )


def source_positions(size, degrees=0.0, zoom=1.0):
    centre = (size - 1) / 2
    angle = math.radians(degrees)
    v, u = np.mgrid[:size, :size] - centre
    return (
        centre + zoom * (u * math.sin(angle) + v * math.cos(angle)),
        centre + zoom * (u * math.cos(angle) - v * math.sin(angle)),
    )


def warp_plane(plane, degrees=0.0, zoom=1.0):
    return sample_bilinear(plane, *source_positions(len(plane), degrees, zoom))


def to_model_input(image):
    planes = [
        resize_plane(image[:, :, channel % image.shape[2]]) for channel in range(3)
    ]
    return (np.array(planes) / 255 - 0.51462) / 0.24967


@cache
def network(folder, name):
    rows = [
        row
        for row in read_input_rows(folder, "model_weights")
        if row["tensor_name"].startswith(name)
    ]
    return {
        row["tensor_name"].removeprefix(f"{name}."): np.reshape(
            row["weights"], row["shape"]
        )
        for row in rows
    }


def xray_features(image, net):
    planes = to_model_input(image)
    patches = np.array(
        [
            planes[:, y : y + 16, x : x + 16]
            for y in range(0, 224, 16)
            for x in range(0, 224, 16)
        ]
    )
    embeddings = (
        np.tensordot(patches, net["patch.weight"], ([1, 2, 3], [1, 2, 3]))
        + net["patch.bias"]
        + net["patch.position"]
    )
    return (embeddings.clip(0).mean(axis=0) - net["norm.mean"]) / net["norm.std"]


def transformer_features(image, net):
    def linear(name, values):
        return values @ net[f"{name}.weight"].T + net[f"{name}.bias"]

    def layer_norm(name, values):
        normalised = (values - values.mean(axis=1, keepdims=True)) / np.sqrt(
            values.var(axis=1, keepdims=True) + 1e-5
        )
        return normalised * net[f"{name}.weight"] + net[f"{name}.bias"]

    embeddings = np.einsum(
        "fcyx,cryqx->rqf",
        net["patch.weight"],
        to_model_input(image).reshape(3, 14, 16, 14, 16),
    )
    tokens = (
        np.vstack([net["token.start"], embeddings.reshape(196, 32) + net["patch.bias"]])
        + net["token.position"]
    )
    for block in ("block1", "block2"):
        qkv = np.hsplit(linear(f"{block}.qkv", layer_norm(f"{block}.norm1", tokens)), 6)
        weights = [np.exp(qkv[head] @ qkv[2 + head].T / 4) for head in (0, 1)]
        head_outputs = [
            attn @ values / attn.sum(axis=1, keepdims=True)
            for attn, values in zip(weights, qkv[4:])
        ]
        tokens = tokens + linear(f"{block}.out", np.hstack(head_outputs))
        x = linear(f"{block}.lin1", layer_norm(f"{block}.norm2", tokens))
        tokens = tokens + linear(
            f"{block}.lin2",
            0.5 * x * (1 + np.tanh(0.7978845608 * (x + 0.044715 * x**3))),
        )
    return layer_norm("norm", tokens)[0]


def xray_logit(image, net):
    hidden = (net["lin1.weight"] @ xray_features(image, net) + net["lin1.bias"]).clip(0)
    return (net["lin2.weight"] @ hidden + net["lin2.bias"]).item()


@cache
def xray_probabilities(folder):
    """Return the stored model's predicted probability for each file in the store, with None for unreadable files."""
    net = network(folder, "xray_net")
    return {
        path: None if image is None else 1 / (1 + math.exp(-xray_logit(image, net)))
        for path, image in decoded_store(folder).items()
    }


def load_scoring_files(folder):
    probabilities = {
        path.removeprefix("test_png/"): probability
        for path, probability in xray_probabilities(folder).items()
        if path.startswith("test_png/")
    }
    return {
        name: probabilities[name]
        for name in sorted(probabilities)
        if "/" not in name and has_image_extension(name)
    }


def has_valid_pixels(row):
    pixels = row["pixels"] or []
    return len(pixels) == 784 and all(
        pixel is not None and 0 <= pixel <= 255 for pixel in pixels
    )


def valid_signs(folder):
    return {
        row["image_id"]: row
        for row in read_input_rows(folder, "sign_images")
        if has_valid_pixels(row) and row["label"] in range(25)
    }


def sign_logits(pixels, net):
    values = np.reshape(pixels, (1, 28, 28)).astype(float)
    for block in "12":
        size, padded = values.shape[1], np.pad(values, ((0, 0), (1, 1), (1, 1)))
        weight = net[f"conv{block}.weight"]
        values = sum(
            np.tensordot(weight[:, :, y, x], padded[:, y : y + size, x : x + size], 1)
            for y in range(3)
            for x in range(3)
        )
        mean, variance, scale, shift = (
            net[f"norm{block}.{param}"][:, None, None]
            for param in ("mean", "var", "weight", "bias")
        )
        values = (values + net[f"conv{block}.bias"][:, None, None] - mean) / np.sqrt(
            variance + 0.00001
        ) * scale + shift
        values = (
            values.reshape(-1, size // 2, 2, size // 2, 2).mean(axis=(2, 4)).clip(0)
        )
    hidden = net["lin1.weight"] @ values.ravel() + net["lin1.bias"]
    return (
        net["lin2.weight"] @ np.where(hidden < 0, hidden * 0.01, hidden)
        + net["lin2.bias"]
    )


def auc(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair; return None if there are no pairs."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def simulate_early_stopping(values, patience, max_steps):
    """Return the number of steps run under early stopping and the best step, where higher values are better."""
    best_step = 0
    for step, value in enumerate(values):
        best_step = step if value > values[best_step] else best_step
        if step - best_step == patience:
            return step + 1, best_step
    return max_steps, best_step
