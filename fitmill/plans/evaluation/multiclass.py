"""Metrics for multiclass runs. An output is valid if its logits are finite and its label is a valid class index."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.functions import scores
from fitmill.learning.objectives import counted_readings
from fitmill.operators import auc, metrics
from fitmill.operators.outputs import (
    BATCH_KEYS,
    EPOCH_KEYS,
    is_valid_multiclass,
    deduplicate_outputs_by_key,
    select_multiclass_outputs,
)
from fitmill.operators.ranks import with_row_index
from fitmill.operators.score_blocks import ROWS_PER_BLOCK
from fitmill.operators.skew import split_by_group_size
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.tables import read_table

BATCH_METRICS = ("loss", "acc", "fbeta", "fdr", "auc")


def compute_batch_metrics(outputs: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and the ``BATCH_METRICS`` for each batch, using one scan and one shuffle.

    Each batch already fit in memory when the model processed it, so it is evaluated in a single task.
    """
    predictions = deduplicate_outputs_by_key(
        outputs.where(is_valid_multiclass()).repartition(*BATCH_KEYS)
    ).select(
        *BATCH_KEYS,
        "label",
        scores.argmax("logits").alias("predicted"),
        scores.cross_entropy("logits", "label").alias("loss"),
        scores.softmax("logits").alias("probabilities"),
    )
    metrics_schema = StructType.fromDDL(
        ", ".join(["n bigint", *(f"{name} double" for name in BATCH_METRICS)])
    )
    output_schema = StructType(
        [*predictions.select(*BATCH_KEYS).schema, *metrics_schema]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def evaluate_batch(key: tuple, batch: pa.Table) -> pa.Table:
        labels = batch["label"].to_numpy()
        probs = batch["probabilities"].combine_chunks()
        results = counted_readings(labels, batch["predicted"].to_numpy())
        results |= {
            "loss": batch["loss"].to_numpy().mean(),
            "auc": auc.macro_auc(auc.class_sides(probs, labels))[1],
        }
        values = [*key, len(batch), *(results[name] for name in BATCH_METRICS)]
        return pa.table([[value] for value in values], schema=arrow_schema)

    return predictions.groupBy(*BATCH_KEYS).applyInArrow(evaluate_batch, output_schema)


def compute_epoch_aucs(
    outputs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute ``n``, ``classes`` and the exact ``macro_auc`` for each run, epoch and phase.

    Epochs with at most ``rows_per_block`` rows are shuffled once, as logits, for both deduplication and grouping.
    Only larger epochs are materialised and split into score blocks. Both paths produce the same result.
    """

    def deduplicate_and_score(
        df: DataFrame, partition_keys: tuple[str, ...]
    ) -> DataFrame:
        deduplicated = deduplicate_outputs_by_key(
            df.where(is_valid_multiclass()).repartition(*partition_keys)
        )
        return deduplicated.withColumn("probabilities", scores.softmax("logits"))

    small_epochs, large_epochs = split_by_group_size(
        outputs.where(F.col("task") == "multiclass"), EPOCH_KEYS, rows_per_block
    )
    aucs = auc.small_group_auc(
        deduplicate_and_score(small_epochs, EPOCH_KEYS), EPOCH_KEYS
    )
    if large_epochs is None:
        return aucs
    # Deduplicate by batch to keep each batch in one partition, so its scores pack efficiently into blocks.
    return aucs.unionByName(
        auc.one_vs_rest_auc(
            deduplicate_and_score(large_epochs, BATCH_KEYS), EPOCH_KEYS, rows_per_block
        )
    )


def log_batch_metrics(outputs: DataFrame, run: RunFolder) -> DataFrame:
    """Write the ``batch_metrics`` table and log each metric as one series per run and phase, in batch order."""
    batch_metrics = run.write("batch_metrics", compute_batch_metrics(outputs))
    indexed = with_row_index(
        batch_metrics,
        ["run_id", "phase"],
        ["epoch", "batch_idx"],
        F.col("epoch"),
        "step",
    )
    unpivoted = indexed.unpivot(
        ["run_id", "phase", "step"], list(BATCH_METRICS), "metric", "reading"
    )
    run.log_batches("batch metrics", unpivoted, F.col("step"), "run_id")
    return batch_metrics


def scored_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each output's predicted class and class probabilities, or nulls if its logits are not all finite."""
    outputs = deduplicate_outputs_by_key(
        read_table(spark, sf_dir, "step_outputs").where(F.col("task") == "multiclass")
    )
    cleaned = outputs.select(
        "output_id",
        F.when(scores.all_finite("logits"), F.col("logits")).alias("logits"),
    )
    return cleaned.select(
        "output_id",
        scores.argmax("logits").alias("predicted"),
        scores.softmax("logits").alias("probabilities"),
    )


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-zero confusion matrix cells for each run, epoch and phase."""
    return metrics.confusion_counts(
        _read_predictions(spark, sf_dir, *EPOCH_KEYS), EPOCH_KEYS
    )


def epoch_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute epoch-level accuracy, micro F1, and support-weighted precision, recall, F1 and F0.5."""
    return metrics.multiclass_scores(
        _read_predictions(spark, sf_dir, *EPOCH_KEYS), EPOCH_KEYS
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, with support, for each run, epoch and phase."""
    return metrics.classification_report(
        _read_predictions(spark, sf_dir, *EPOCH_KEYS), EPOCH_KEYS
    )


def false_discovery_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the false discovery rate both accumulated across batches and over the full epoch."""
    return metrics.batched_false_discovery(
        _read_predictions(spark, sf_dir, *BATCH_KEYS), EPOCH_KEYS, "batch_idx"
    )


def batch_versus_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the logged epoch metrics, which average batches, lie from those of the whole epoch."""
    return metrics.batch_versus_whole(
        _read_predictions(spark, sf_dir, *BATCH_KEYS), EPOCH_KEYS, "batch_idx"
    )


def cross_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean log loss for each run, epoch and phase. Numerically stable for large logits."""
    loss = scores.cross_entropy("logits", "label").alias("loss")
    losses = select_multiclass_outputs(
        read_table(spark, sf_dir, "step_outputs"), *EPOCH_KEYS, loss
    )
    return losses.groupBy(*EPOCH_KEYS).agg(
        F.count("*").alias("n"), F.avg("loss").alias("loss")
    )


def one_vs_rest_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact macro ROC AUC for each run, epoch and phase."""
    return compute_epoch_aucs(read_table(spark, sf_dir, "step_outputs"))


def batch_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log and return per-batch loss, accuracy, F0.5, false discovery rate and AUC, as reported during training."""
    return log_batch_metrics(
        read_table(spark, sf_dir, "step_outputs"),
        RunFolder.scratch(spark, "evaluation"),
    )


def _read_predictions(spark: SparkSession, sf_dir: str, *keys: str) -> DataFrame:
    return select_multiclass_outputs(
        read_table(spark, sf_dir, "step_outputs"),
        *keys,
        "label",
        scores.argmax("logits").alias("predicted"),
    )
