"""The few network layers that the models need, as numpy functions for use inside tasks.

Examples lie on the *last* axis, so pictures are ``channels x rows x columns x examples``. A layer
takes its input and the current ``Pass``, and returns its output with a function that carries a
gradient back.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np

from fitmill.arrays import Shapes, Tensors
from fitmill.learning.products import MapFn, MatmulFn

Backward = Callable[[np.ndarray], np.ndarray]
Layer = Callable[[np.ndarray, "Pass"], tuple[np.ndarray, Backward]]
NORM_EPSILON = 1e-5


@dataclass
class Pass:
    """One batch's way through a network; it trains if it has a random generator.

    For a part of a batch, ``within`` holds the places of its examples and the size of the whole batch.
    """

    tensors: Tensors
    rng: np.random.Generator | None = None
    gradients: Tensors = field(default_factory=dict)
    statistics: Tensors = field(default_factory=dict)
    within: tuple[np.ndarray, int] | None = None
    multiply: MatmulFn = operator.matmul
    each: MapFn = map
    forward_only: bool = False

    def random(self, shape: tuple[int, ...]) -> np.ndarray:
        """Uniform draws. Each example gets those that it would get in its whole batch."""
        places, size = self.within or (slice(None), shape[-1])
        return self.rng.random((*shape[:-1], size))[..., places]

    def through(
        self, layers: Sequence[Layer], values: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """The output of a stack of layers, and the function that fills ``gradients`` from its gradient."""
        steps = []
        for layer in layers:
            values, step = layer(values, self)
            steps.append(step)

        def backward(gradient: np.ndarray) -> np.ndarray:
            for step in reversed(steps):
                gradient = step(gradient)
            return gradient

        return values, backward

    def forward(self, layers: Sequence[Layer], values: np.ndarray) -> np.ndarray:
        """The output alone. What a layer kept for its gradient is freed at once, so the next one reuses the memory."""
        run = replace(self, forward_only=True)
        for layer in layers:
            values = layer(values, run)[0]
        return values

    def add_gradients(self, layer: str, **gradients: np.ndarray) -> None:
        """Add to the gradients of a layer's tensors, given by role."""
        for role, gradient in gradients.items():
            name = f"{layer}.{role}"
            self.gradients[name] = self.gradients.get(name, 0) + gradient.reshape(
                self.tensors[name].shape
            )


def init_tensors(shapes: Shapes, rng: np.random.Generator) -> Tensors:
    """Weights uniform within ``1 / sqrt(inputs)``; scales and variances 1; all else 0."""
    tensors = {}
    for name, shape in shapes.items():
        if len(shape) > 1:
            tensors[name] = (
                rng.uniform(-1, 1, shape) / math.sqrt(math.prod(shape[1:]))
            ).astype(np.float32)
        else:
            tensors[name] = np.full(
                shape, name.endswith((".weight", ".var")), np.float32
            )
    return tensors


def dense(name: str) -> Layer:
    """Weight ``[out, in]`` times the input, plus a bias."""

    def layer(inputs, run):
        weight = run.tensors[f"{name}.weight"]

        def backward(gradient):
            run.add_gradients(
                name, weight=run.multiply(gradient, inputs.T), bias=gradient.sum(axis=1)
            )
            return run.multiply(weight.T, gradient)

        return (
            run.multiply(weight, inputs) + run.tensors[f"{name}.bias"][:, None],
            backward,
        )

    return layer


def convolution(
    name: str, stride: int = 1, on_pixels: bool = False, frozen: bool = False
) -> Layer:
    """Weight ``[out, in, k, k]``, not flipped, with one ring of zero padding.

    Pixels need no gradient, and neither does a ``frozen`` weight.
    """

    def layer(inputs, run):
        weight = run.tensors[f"{name}.weight"]
        kernel = weight.reshape(len(weight), -1)
        windows = _im2col(inputs, weight.shape[-1], stride)
        columns = windows.reshape(kernel.shape[1], -1)

        def backward(gradient):
            flat = gradient.reshape(len(kernel), -1)
            if not frozen:
                run.add_gradients(
                    name, weight=run.multiply(flat, columns.T), bias=flat.sum(axis=1)
                )
            if on_pixels:
                return None
            return _col2im(
                run.multiply(kernel.T, flat).reshape(windows.shape),
                inputs.shape[1],
                stride,
            )

        outputs = run.multiply(kernel, columns)
        outputs += run.tensors[f"{name}.bias"][:, None]
        return outputs.reshape(-1, *windows.shape[3:]), backward

    return layer


def transposed_convolution(name: str) -> Layer:
    """A transposed convolution with weight ``[in, out, 4, 4]`` that doubles both sides."""

    def layer(inputs, run):
        weight = run.tensors[f"{name}.weight"]
        kernel = weight.reshape(len(weight), -1)
        flat = inputs.reshape(len(inputs), -1)

        def backward(gradient):
            columns = _im2col(gradient, 4, 2).reshape(kernel.shape[1], -1)
            run.add_gradients(name, weight=run.multiply(flat, columns.T))
            return run.multiply(kernel, columns).reshape(inputs.shape)

        windows = run.multiply(kernel.T, flat).reshape(
            *weight.shape[1:], *inputs.shape[1:]
        )
        return _col2im(windows, 2 * inputs.shape[1], 2), backward

    return layer


def batch_norm(name: str) -> Layer:
    """Per channel; uses the batch's own mean and variance in training and the stored ones otherwise."""

    def layer(inputs, run):
        flat = inputs.reshape(len(inputs), -1)
        training = run.rng is not None
        mean = flat.mean(axis=1) if training else run.tensors[f"{name}.mean"]
        centred = flat - mean[:, None]
        variance = (
            np.vecdot(centred, centred) / flat.shape[1]
            if training
            else run.tensors[f"{name}.var"]
        )
        run.statistics |= {f"{name}.mean": mean, f"{name}.var": variance}
        shrink = 1 / np.sqrt(variance + NORM_EPSILON)
        shape = inputs.shape
        gain = (run.tensors[f"{name}.weight"] * shrink)[:, None]

        def backward(gradient):
            gradient = gradient.reshape(centred.shape)
            count = centred.shape[1]
            along = np.vecdot(gradient, centred) * shrink
            total = gradient.sum(axis=1)
            run.add_gradients(name, weight=along, bias=total)
            result = centred * (-along * shrink / count)[:, None]
            result -= (total / count)[:, None]
            result += gradient
            result *= gain
            return result.reshape(shape)

        outputs = centred * gain
        outputs += run.tensors[f"{name}.bias"][:, None]
        return outputs.reshape(shape), backward

    return layer


def mean_pool(inputs: np.ndarray, run: Pass) -> tuple[np.ndarray, Backward]:
    """The mean of each 2 x 2 block."""
    rows = inputs[:, ::2] + inputs[:, 1::2]
    return (
        (rows[:, :, ::2] + rows[:, :, 1::2]) * 0.25,
        lambda gradient: (gradient * 0.25).repeat(2, axis=2).repeat(2, axis=1),
    )


def relu(leak: float = 0.0) -> Layer:
    """Multiplies negative values by ``leak``."""

    def layer(inputs, run):
        slope = np.maximum((inputs > 0).astype(inputs.dtype), leak)
        return inputs * slope, lambda gradient: gradient * slope

    return layer


def tanh(inputs: np.ndarray, run: Pass) -> tuple[np.ndarray, Backward]:
    """Squashes values into -1 to 1."""
    outputs = np.tanh(inputs)
    return outputs, lambda gradient: gradient * (1 - outputs**2)


def dropout(rate: float) -> Layer:
    """Zeroes a share of the values in training and scales up the others."""

    def layer(inputs, run):
        kept = (
            1
            if run.rng is None
            else (run.random(inputs.shape) >= rate) / np.float32(1 - rate)
        )
        return inputs * kept, lambda gradient: gradient * kept

    return layer


def reshape(*shape: int) -> Layer:
    """Gives every example the given shape."""
    return lambda inputs, run: (
        inputs.reshape(*shape, inputs.shape[-1]),
        lambda gradient: gradient.reshape(inputs.shape),
    )


def _im2col(pictures: np.ndarray, size: int, stride: int) -> np.ndarray:
    return np.ascontiguousarray(window_views(pictures, size, stride))


def window_views(pictures: np.ndarray, size: int, stride: int) -> np.ndarray:
    """What each kernel cell sees: ``channels x size x size x rows x columns x examples``."""
    padded = np.pad(pictures, ((0, 0), (1, 1), (1, 1), (0, 0)))
    views = np.lib.stride_tricks.sliding_window_view(padded, (size, size), axis=(1, 2))[
        :, ::stride, ::stride
    ]
    return views.transpose(0, 4, 5, 1, 2, 3)


def _col2im(windows: np.ndarray, side: int, stride: int) -> np.ndarray:
    """The adjoint of ``window_views``: add every value back to the pixel that it was read from."""
    channels, size, _, rows, _, examples = windows.shape
    padded = np.zeros((channels, side + 2, side + 2, examples), windows.dtype)
    for row, column in product(range(size), repeat=2):
        padded[:, row::stride, column::stride][:, :rows, :rows] += windows[
            :, row, column
        ]
    return padded[:, 1:-1, 1:-1]
