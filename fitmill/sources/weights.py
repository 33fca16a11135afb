"""Load a network's weights from the tensor table."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.arrays import Shapes, Tensors
from fitmill.execution import collect_at_most


def read_network(weights: DataFrame, network: str, shapes: Shapes) -> Tensors:
    """Load the ``<network>.<name>`` tensors listed in ``shapes``, raising if any is missing or has the wrong shape."""
    network_weights = weights.where(
        F.col("tensor_name").isin([f"{network}.{name}" for name in shapes])
    )
    tensors = {}
    for name, shape, values in collect_at_most(
        network_weights.select("tensor_name", "shape", "weights"),
        len(shapes),
        "tensors",
    ):
        if math.prod(shape) != len(values):
            raise ValueError(
                f"tensor {name} has {len(values)} values for the shape {tuple(shape)}"
            )
        tensors[name.removeprefix(f"{network}.")] = np.array(
            values, np.float32
        ).reshape(shape)
    return validate_tensors(tensors, network, shapes)


def validate_tensors(tensors: Tensors, network: str, shapes: Shapes) -> Tensors:
    """Return the tensors listed in ``shapes``, validating that each has the expected shape and finite values."""
    for name, shape in shapes.items():
        if name not in tensors:
            raise ValueError(f"tensor {network}.{name} is missing")
        if tensors[name].shape != shape:
            raise ValueError(
                f"tensor {network}.{name} has the shape {tensors[name].shape}, expected {shape}"
            )
        if not np.isfinite(tensors[name]).all():
            raise ValueError(
                f"tensor {network}.{name} holds values that are not finite"
            )
    return {name: tensors[name] for name in shapes}
