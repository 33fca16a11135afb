"""The hand-sign classifier, a small convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.arrays import Tensors, to_lists, to_matrix
from fitmill.learning.layers import (
    Pass,
    batch_norm,
    dense,
    dropout,
    mean_pool,
    relu,
    reshape,
)
from fitmill.learning.learner import Classifier
from fitmill.learning.objectives import (
    MULTICLASS_METRICS,
    Readings,
    multiclass_objective,
)
from fitmill.learning.pieces import by_channel, chunked_convolution
from fitmill.operators.pixels import (
    PIXELS,
    SIDE,
    SIGN_CLASSES,
    apply_sign_draws,
    with_sign_draws,
)
from fitmill.sources.weights import validate_tensors

HIDDEN_UNITS = 100
_DENSE_SHAPES = {
    "lin1.weight": (HIDDEN_UNITS, PIXELS),
    "lin1.bias": (HIDDEN_UNITS,),
    "lin2.weight": (SIGN_CLASSES, HIDDEN_UNITS),
    "lin2.bias": (SIGN_CLASSES,),
}
# Pictures are always scored this many at a time, so equal ones take the same arithmetic path.
SCORING_WIDTH = 64


class SignConvNet(Classifier):
    """Two convolution blocks and two dense layers on unscaled grey levels, trained on augmented pictures."""

    network = "sign_cnn"
    metrics = MULTICLASS_METRICS
    shapes = {
        "conv1.weight": (8, 1, 3, 3),
        "conv1.bias": (8,),
        **{f"norm1.{role}": (8,) for role in ("mean", "var", "weight", "bias")},
        "conv2.weight": (16, 8, 3, 3),
        "conv2.bias": (16,),
        **{f"norm2.{role}": (16,) for role in ("mean", "var", "weight", "bias")},
        **_DENSE_SHAPES,
    }
    blocks = (
        *(
            chunked_convolution("conv1", on_pixels=True),
            by_channel("norm1", batch_norm("norm1"), mean_pool, relu()),
        ),
        *(
            chunked_convolution("conv2"),
            by_channel("norm2", batch_norm("norm2"), mean_pool, relu()),
        ),
    )
    layers = (
        *blocks,
        *(reshape(-1), dense("lin1"), relu(leak=0.01), dropout(0.3), dense("lin2")),
    )

    def for_epoch(self, rows: DataFrame, epoch: int, seed: int) -> DataFrame:
        return with_sign_draws(rows, epoch, seed)

    def settle(
        self, tensors: Tensors, batch: pa.Table, rng: np.random.Generator
    ) -> Tensors:
        run = Pass(tensors, rng)
        run.forward(self.blocks, self.inputs(batch))
        return run.statistics

    def inputs(self, batch: pa.Table) -> np.ndarray:
        if "mirrored" in batch.column_names:
            levels = apply_sign_draws(
                batch["pixels"], batch["mirrored"], batch["angle"]
            )
        else:
            levels = to_matrix(batch["pixels"], PIXELS)
        return levels.T.astype(np.float32, order="C").reshape(1, SIDE, SIDE, -1)

    def objective(
        self, logits: np.ndarray, batch: pa.Table
    ) -> tuple[Readings, np.ndarray]:
        return multiclass_objective(logits, batch["label"].to_numpy())

    def description(self) -> dict:
        return {"network": self.network}

    def logits_of(self, pixels: Column | str, tensors: Tensors) -> Column:
        """The 25 logits of valid pictures, in double precision."""
        exact = {
            name: tensor.astype(np.float64)
            for name, tensor in validate_tensors(
                tensors, self.network, self.shapes
            ).items()
        }

        @F.arrow_udf("array<double>")
        def score(levels: pa.Array) -> pa.Array:
            places = np.resize(
                np.arange(len(levels)),
                (-(-len(levels) // SCORING_WIDTH), SCORING_WIDTH),
            )
            logits = [
                self.logits(exact, pa.table({"pixels": levels.take(some)})).T
                for some in places
            ]
            return to_lists(np.concatenate(logits)[: len(levels)])

        return score(pixels)
