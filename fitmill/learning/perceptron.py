"""Multilayer perceptron for hand signs: standardised pixels, one sigmoid hidden layer and a softmax output.

The model is a Spark ML pipeline, and Spark ML's trainer is used for up to a few thousand images. That trainer stores
eight bytes per pixel and multiplies matrices in pure Java, so larger datasets are trained here instead: each task
stores one byte per pixel and accumulates a gradient with numpy, and a tree reduction sums the gradients. The results
differ only in floating-point rounding.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitmill.arrays import to_matrix
from fitmill.execution import (
    cached,
    initialize_worker,
    create_small_dataframe,
    get_task_slots,
)
from fitmill.learning.lbfgs import minimise
from fitmill.learning.reduction import sum_in_order, unpack_vector
from fitmill.learning.sign_models import HIDDEN_UNITS
from fitmill.operators.pixels import PIXELS, SIGN_CLASSES, unsigned_levels

# The loss is the mean of the per-block mean losses. Rows are hash-partitioned into groups by id, then sorted by id and
# split into blocks, so the blocks depend only on the training data.
ROWS_PER_GROUP = 2048
ROWS_PER_BLOCK = 128
MAX_GROUPS_PER_TASK = 64
# Up to this many groups, Spark ML's built-in trainer is about as fast.
MAX_UNCOMPRESSED_GROUPS = 2
# Number of images upcast to float64 at a time.
ROWS_PER_MATMUL = 256
_SHAPES = [
    (PIXELS, HIDDEN_UNITS),
    (HIDDEN_UNITS,),
    (HIDDEN_UNITS, SIGN_CLASSES),
    (SIGN_CLASSES,),
]

# A row group's labels and its ``images x pixels`` matrix of pixel values.
Group = tuple[np.ndarray, np.ndarray]


def fit_perceptron(
    train_df: DataFrame, max_iterations: int, seed: int
) -> PipelineModel:
    """Fit a classifier for ``label`` on packed ``pixels``. The model takes a ``levels`` vector and standardises it."""
    spark = train_df.sparkSession
    num_rows = train_df.count()
    if (num_groups := math.ceil(num_rows / ROWS_PER_GROUP)) <= MAX_UNCOMPRESSED_GROUPS:
        levels_df = train_df.withColumn(
            "levels", unsigned_levels("pixels")
        ).repartition(num_groups, "image_id")
        return _fit_pipeline(
            levels_df.sortWithinPartitions("image_id"),
            maxIter=max_iterations,
            seed=seed,
        )
    with cached(_build_row_groups(train_df, num_groups)) as groups_rdd:
        sums, sum_squares = _sum_over_groups(groups_rdd, _compute_moments).astype(
            object
        )
        mean = (sums / num_rows).astype(np.float64)
        std = np.sqrt(
            (
                (num_rows * sum_squares - sums**2) / (num_rows * max(num_rows - 1, 1))
            ).astype(np.float64)
        )
        scale = np.divide(1, std, out=np.zeros(PIXELS), where=std > 0)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            totals = _sum_over_groups(
                groups_rdd, partial(_compute_loss_and_gradient, weights, mean, scale)
            )
            return totals[1] / totals[0], totals[2:] / totals[0]

        initial_weights = (
            _build_pipeline_model(spark, mean, std, seed=seed)
            .stages[-1]
            .weights.toArray()
        )
        weights = minimise(objective, initial_weights, max_iterations)
    return _build_pipeline_model(
        spark, mean, std, seed=seed, initialWeights=Vectors.dense(weights)
    )


def _build_row_groups(train_df: DataFrame, num_groups: int) -> RDD:
    slots = get_task_slots(train_df.sparkSession)
    num_tasks = min(
        num_groups, slots * math.ceil(num_groups / (slots * MAX_GROUPS_PER_TASK))
    )

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("image_id")
        labels = group["label"].to_numpy().astype(np.uint8)
        pixels = to_matrix(group["pixels"], PIXELS)
        return pa.table({"labels": [labels.tobytes()], "levels": [pixels.tobytes()]})

    def unpack(row: Row) -> Group:
        return np.frombuffer(row.labels, np.uint8), np.frombuffer(
            row.levels, np.uint8
        ).reshape(-1, PIXELS)

    df = train_df.select(
        "image_id",
        "label",
        "pixels",
        F.pmod(F.hash("image_id"), F.lit(num_groups)).alias("group"),
    )
    packed_df = (
        df.repartitionById(num_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack, "labels binary, levels binary")
    )
    return packed_df.rdd.map(unpack)


def _sum_over_groups(
    groups_rdd: RDD, group_fn: Callable[[Group], np.ndarray]
) -> np.ndarray:
    def sum_partition(partition: Iterator[Group]) -> Iterator[np.ndarray]:
        initialize_worker()
        yield sum(map(group_fn, partition))

    return sum_in_order(groups_rdd.mapPartitions(sum_partition))


def _compute_moments(group: Group) -> np.ndarray:
    pixels = group[1].astype(np.uint16)
    return np.stack(
        [
            pixels.sum(axis=0, dtype=np.int64),
            (pixels * pixels).sum(axis=0, dtype=np.int64),
        ]
    )


def _compute_loss_and_gradient(
    weights: np.ndarray, mean: np.ndarray, scale: np.ndarray, group: Group
) -> np.ndarray:
    """Return a vector holding the group's block count, the sum of per-block mean losses, and that sum's gradient."""
    (labels, pixels), totals = group, np.zeros(2 + len(weights))
    w1, b1, w2, b2 = unpack_vector(weights, _SHAPES)
    w1 = w1 * scale[:, None]
    gradients = unpack_vector(totals[2:], _SHAPES)
    block_ids = np.arange(len(labels)) // ROWS_PER_BLOCK
    sample_weights = 1 / np.bincount(block_ids)[block_ids]
    for start in range(0, len(labels), ROWS_PER_MATMUL):
        batch = slice(start, start + ROWS_PER_MATMUL)
        centred = pixels[batch] - mean
        one_hot = labels[batch, None] == np.arange(SIGN_CLASSES)
        with np.errstate(over="ignore"):
            hidden = 1 / (1 + np.exp(-(centred @ w1 + b1)))
        logits = hidden @ w2 + b2
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        dz2 = (np.exp(logits) - one_hot) * sample_weights[batch, None]
        dz1 = dz2 @ w2.T * hidden * (1 - hidden)
        totals[1] -= logits[one_hot] @ sample_weights[batch]
        for total, batch_grad in zip(
            gradients,
            (centred.T @ dz1, dz1.sum(axis=0), hidden.T @ dz2, dz2.sum(axis=0)),
        ):
            total += batch_grad
    gradients[0] *= scale[:, None]
    totals[0] = block_ids[-1] + 1
    return totals


def _build_pipeline_model(
    spark: SparkSession, mean: np.ndarray, std: np.ndarray, **settings: object
) -> PipelineModel:
    """Build a model with the given scaler statistics and the initial weights determined by ``settings``.

    Spark ML only creates models by fitting, so run zero iterations on two synthetic rows with this mean and std.
    """
    rows = [(0, mean + sign * std / math.sqrt(2)) for sign in (-1, 1)]
    return _fit_pipeline(
        create_small_dataframe(spark, rows, "label int, levels array<double>"),
        maxIter=0,
        **settings,
    )


def _fit_pipeline(train_df: DataFrame, **settings: object) -> PipelineModel:
    scaler = StandardScaler(inputCol="levels", outputCol="features", withMean=True)
    classifier = MultilayerPerceptronClassifier(
        layers=[PIXELS, HIDDEN_UNITS, SIGN_CLASSES], **settings
    )
    return Pipeline(stages=[scaler, classifier]).fit(
        train_df.withColumn("levels", array_to_vector(F.col("levels")))
    )
