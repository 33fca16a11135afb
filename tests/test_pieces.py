"""Splitting a sign network batch across threads gives the same results as the unchunked layers."""

import numpy as np
import pyarrow as pa
import pytest

from fitmill.learning.layers import Pass, batch_norm, convolution, mean_pool, relu
from fitmill.learning.sign_models import SignConvNet

PLAIN_LAYERS = (
    *(convolution("conv1", on_pixels=True), batch_norm("norm1"), mean_pool, relu()),
    *(convolution("conv2"), batch_norm("norm2"), mean_pool, relu()),
    *SignConvNet.layers[len(SignConvNet.blocks) :],
)


@pytest.mark.parametrize("size", [1, 21, 48])
def test_chunked_outputs_and_gradients_match_plain_layers(size):
    rng, results = np.random.default_rng(0), []
    tensors = {
        name: rng.normal(size=shape) for name, shape in SignConvNet.shapes.items()
    }
    images = rng.normal(size=(1, 28, 28, size))
    grad_output = rng.normal(size=(25, size))
    for layers in (PLAIN_LAYERS, SignConvNet.layers):
        model_pass = Pass(tensors, np.random.default_rng(1))
        logits, backward = model_pass.through(layers, images)
        backward(grad_output)
        results.append(
            {"logits": logits} | model_pass.gradients | model_pass.statistics
        )
    assert results[0].keys() == results[1].keys()
    assert all(
        np.allclose(results[0][name], results[1][name], 1e-10, 1e-8)
        for name in results[0]
    )
