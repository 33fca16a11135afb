"""Layers that process large image batches in row or channel chunks, with the same arithmetic as the standard layers.

Each chunk stays in the CPU cache between operations, and chunks can be processed on separate threads.
"""

from functools import partial
from operator import call

import numpy as np

from fitmill.arrays import Tensors
from fitmill.learning.layers import Layer, Pass, convolution, window_views

# Only batches whose size is a multiple of this are chunked, because BLAS kernels round remainder columns differently.
LANES = 16


def chunked_convolution(name: str, on_pixels: bool = False) -> Layer:
    """Create a row-chunked equivalent of ``convolution`` with a stride of 1."""

    def layer(inputs, run):
        if inputs.shape[-1] % LANES:
            return convolution(name, on_pixels=on_pixels)(inputs, run)
        weight = run.tensors[f"{name}.weight"]
        bias = run.tensors[f"{name}.bias"]
        kernel = weight.reshape(len(weight), -1)
        views = window_views(inputs, weight.shape[-1], 1)
        shape = views.shape[3:]
        dtype = np.result_type(kernel, inputs)
        outputs = np.empty((len(kernel), *shape), dtype)

        def forward(windows: np.ndarray, out: np.ndarray) -> None:
            columns = np.ascontiguousarray(windows).reshape(shape[1], -1, shape[2])
            np.add(kernel @ columns, bias[:, None], out=out)

        def backward(gradient):
            flat_grad = gradient.reshape(len(kernel), -1)
            kernel_t = kernel.T.copy()
            kernel_size = weight.shape[-1]

            def compute_weight_grad() -> np.ndarray:
                return (
                    flat_grad
                    @ np.ascontiguousarray(views).reshape(kernel.shape[1], -1).T
                )

            def compute_input_grad() -> np.ndarray | None:
                if on_pixels:
                    return None
                padded = np.zeros(
                    (len(views), shape[0] + 2, shape[1] + 2, shape[2]), dtype
                )
                # Iterate over rows in reverse to match the standard layer's summation order for each pixel.
                for row in reversed(range(shape[0])):
                    window_grads = kernel_t @ np.ascontiguousarray(
                        gradient[:, row].swapaxes(0, 1)
                    )
                    window_grads = np.moveaxis(
                        window_grads.reshape(shape[1], *views.shape[:3], -1), 0, 3
                    )
                    for column in range(kernel_size):
                        padded[
                            :, row : row + kernel_size, column : column + shape[1]
                        ] += window_grads[:, :, column]
                return padded[:, 1:-1, 1:-1]

            dw, db, dx = run.each(
                call,
                (
                    compute_weight_grad,
                    partial(flat_grad.sum, axis=1),
                    compute_input_grad,
                ),
            )
            run.add_gradients(name, weight=dw, bias=db)
            return dx

        list(
            run.each(
                forward,
                views.transpose(3, 4, 0, 1, 2, 5),
                outputs.transpose(1, 2, 0, 3),
            )
        )
        return outputs, backward

    return layer


def by_channel(name: str, *layers: Layer) -> Layer:
    """Create a layer that applies ``layers`` to each channel independently.

    The layers must not mix channels. Only the layer called ``name`` may have tensors, with one value per channel.
    """

    def layer(inputs, run):
        keys = [key for key in run.tensors if key.startswith(f"{name}.")]
        shape, dtype = inputs.shape, inputs.dtype
        channel_runs = [
            Pass({key: run.tensors[key][i : i + 1] for key in keys}, run.rng)
            for i in range(shape[0])
        ]

        def forward(ch_run: Pass, plane: np.ndarray) -> tuple:
            return (
                (ch_run.forward(layers, plane), None)
                if run.forward_only
                else ch_run.through(layers, plane)
            )

        outputs, backward_fns = zip(*run.each(forward, channel_runs, inputs[:, None]))
        run.statistics |= _concat_channels(
            [ch_run.statistics for ch_run in channel_runs]
        )

        def backward(gradient):
            dx = np.empty(shape, dtype)
            list(
                run.each(
                    lambda fn, grad, out: np.copyto(out, fn(grad)),
                    backward_fns,
                    gradient[:, None],
                    dx[:, None],
                )
            )
            param_grads = _concat_channels(
                [ch_run.gradients for ch_run in channel_runs]
            )
            run.add_gradients(
                name,
                **{
                    key.removeprefix(f"{name}."): param_grads[key]
                    for key in param_grads
                },
            )
            for ch_run in channel_runs:
                ch_run.gradients.clear()
            return dx

        return np.concatenate(outputs), backward

    return layer


def _concat_channels(channel_tensors: list[Tensors]) -> Tensors:
    return {
        key: np.concatenate([tensors[key] for tensors in channel_tensors])
        for key in channel_tensors[0]
    }
