"""Metrics for binary and adversarial runs. A valid binary output has a label of 0 or 1 and a finite logit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.execution import get_shuffle_partitions
from fitmill.functions import scores
from fitmill.functions.numbers import is_finite
from fitmill.operators import auc, metrics
from fitmill.operators.outputs import (
    BATCH_KEYS,
    EPOCH_KEYS,
    select_binary_outputs,
    deduplicate_outputs,
)
from fitmill.operators.predictions import with_prediction
from fitmill.operators.score_blocks import ROWS_PER_BLOCK
from fitmill.operators.skew import split_by_group_size
from fitmill.operators.tracking import build_sparse_epoch_log
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.tables import read_table

LOGGED_METRICS = ("loss", "acc", "recall", "spec", "f1", "auc")


def compute_epoch_metrics(
    outputs: DataFrame, runs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute the six ``LOGGED_METRICS`` per batch and average them per epoch, weighted by batch size.

    A batch of at most ``rows_per_block`` rows is deduplicated and ranked with a single shuffle and sort.
    Only larger batches are range-partitioned into score blocks. Both paths give the same result.
    """
    batches = _aggregate_batches(outputs, rows_per_block)
    batch_size = F.col("positives") + F.col("negatives")
    rate_exprs = metrics.binary_rates()
    batch_metrics = {
        "acc": rate_exprs["accuracy"],
        "recall": rate_exprs["recall"],
        "spec": rate_exprs["specificity"],
        "f1": rate_exprs["f1"],
        "auc": F.zeroifnull("auc"),
        **{name: F.col(name) / batch_size for name in _losses_by_label()},
    }
    epochs = metrics.batch_weighted_means(
        batches.withColumns({"n": batch_size, **batch_metrics}),
        EPOCH_KEYS,
        list(batch_metrics),
    )
    return _with_weighted_loss(epochs, runs).select(*EPOCH_KEYS, "n", *LOGGED_METRICS)


def write_epoch_log(
    outputs: DataFrame, runs: DataFrame, run_folder: RunFolder
) -> DataFrame:
    """Write the result of ``compute_epoch_metrics`` as a table and as the wide-format CSV ``epoch_log``."""
    epochs = run_folder.write("epoch_metrics", compute_epoch_metrics(outputs, runs))
    run_folder.write_csv(
        "epoch_log", build_sparse_epoch_log(epochs, ["run_id", "epoch"], LOGGED_METRICS)
    )
    return epochs


def scored_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability and predicted class for each binary output."""
    return with_prediction(
        deduplicate_outputs(
            read_table(spark, sf_dir, "step_outputs").where(F.col("task") == "binary"),
            "score",
        )
    )


def rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute epoch-level confusion counts, accuracy, recall, specificity and F1."""
    return metrics.binary_confusion(
        _read_binary_outputs(spark, sf_dir), EPOCH_KEYS
    ).withColumns(metrics.binary_rates())


def exact_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run, epoch and phase."""
    return auc.roc_auc(_read_binary_outputs(spark, sf_dir), EPOCH_KEYS)


def approximate_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.005, using sketches instead of a sort."""
    return auc.approximate_auc(_read_binary_outputs(spark, sf_dir), EPOCH_KEYS)


def weighted_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute binary cross-entropy with and without each run's positive class weight."""
    mean_losses = [F.avg(loss).alias(name) for name, loss in _losses_by_label().items()]
    epochs = (
        _read_binary_outputs(spark, sf_dir)
        .groupBy(*EPOCH_KEYS)
        .agg(F.count("*").alias("n"), *mean_losses)
    )
    return _with_weighted_loss(
        epochs, read_table(spark, sf_dir, "training_runs")
    ).select(
        *EPOCH_KEYS,
        "n",
        "pos_weight",
        F.col("loss").alias("weighted_loss"),
        (F.col("positive_loss") + F.col("negative_loss")).alias("plain_loss"),
    )


def epoch_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproduce the training epoch log: six per-batch metrics, averaged with batch size as the weight."""
    outputs = read_table(spark, sf_dir, "step_outputs")
    runs = read_table(spark, sf_dir, "training_runs")
    return write_epoch_log(outputs, runs, RunFolder.scratch(spark, "evaluation"))


def adversarial_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute discriminator and generator losses per epoch from the discriminator's logged probabilities."""
    phase = F.col("phase")
    score = F.col("score").cast("double")
    is_valid = (
        (F.col("task") == "adversarial")
        & phase.isin("real", "fake", "fooling")
        & score.between(0, 1)
    )
    outputs = deduplicate_outputs(
        read_table(spark, sf_dir, "step_outputs").where(is_valid), *EPOCH_KEYS, "score"
    )
    loss = scores.capped_log_loss(F.when(phase == "fake", 1 - score).otherwise(score))
    real_loss, fake_loss, generator_loss = (
        F.avg(F.when(phase == name, loss)) for name in ("real", "fake", "fooling")
    )
    return outputs.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n"),
        real_loss.alias("loss_real"),
        fake_loss.alias("loss_fake"),
        (real_loss + fake_loss).alias("loss_d"),
        generator_loss.alias("loss_g"),
    )


def _read_binary_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return select_binary_outputs(read_table(spark, sf_dir, "step_outputs"), *EPOCH_KEYS)


def _aggregate_batches(outputs: DataFrame, rows_per_block: int) -> DataFrame:
    """Compute the AUC, confusion counts and summed losses for each batch."""
    sum_exprs = metrics.binary_outcomes() | _losses_by_label()
    small_batches, large_batches = split_by_group_size(
        outputs.where(F.col("task") == "binary"), BATCH_KEYS, rows_per_block
    )
    # An explicit partition count stops AQE from coalescing by shuffle size, which is far below what the sort needs.
    small_batches = small_batches.repartition(
        get_shuffle_partitions(outputs.sparkSession), *BATCH_KEYS
    )
    totals = auc.roc_auc(
        select_binary_outputs(small_batches, *BATCH_KEYS, small_groups=True),
        BATCH_KEYS,
        sum_exprs,
        small_groups=True,
    )
    if large_batches is None:
        return totals
    return totals.unionByName(
        auc.roc_auc(
            select_binary_outputs(large_batches, *BATCH_KEYS), BATCH_KEYS, sum_exprs
        )
    )


def _losses_by_label() -> dict[str, Column]:
    """Return per-row losses split by label, so the run's class weight can be applied after aggregation."""
    label = F.col("label")
    loss = scores.binary_cross_entropy(F.col("score"), label)
    return {
        "positive_loss": F.when(label == 1, loss).otherwise(0.0),
        "negative_loss": F.when(label == 0, loss).otherwise(0.0),
    }


def _with_weighted_loss(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    weights = runs.select("run_id", "pos_weight").where(
        is_finite("pos_weight") & (F.col("pos_weight") > 0)
    )
    weighted = epochs.join(weights, "run_id", "left").fillna(1.0, ["pos_weight"])
    return weighted.withColumn(
        "loss", F.col("pos_weight") * F.col("positive_loss") + F.col("negative_loss")
    )
