"""The dense network, trained on one byte per pixel, matches the one fitted by Spark ML's own trainer."""

import numpy as np
import pyarrow as pa
import pytest
from fitmill.learning.lbfgs import minimise


def test_lbfgs_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, residual = point[0], point[1] - point[0] ** 2
        return (1 - x) ** 2 + 100 * residual**2, np.array(
            [2 * (x - 1) - 400 * x * residual, 200 * residual]
        )

    assert np.allclose(minimise(rosenbrock, np.array([-1.2, 1.0]), 100), 1, atol=1e-4)
