"""Streaming metrics over model outputs.

There is no watermark: each output is counted exactly once, however late it or a duplicate arrives. All seen IDs
are therefore kept in the state store, which should be RocksDB on a cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions import scores
from fitmill.operators.outputs import (
    deduplicate_outputs,
    is_valid_binary,
    is_valid_multiclass,
)
from fitmill.operators.predictions import outcome_counts, with_prediction
from fitmill.storage import create_scratch_folder
from fitmill.streaming.feeds import replay_table
from fitmill.streaming.live import LiveTable, write_streaming_aggregate

MICROSECONDS_PER_HOUR = 3_600_000_000


def track_epoch_metrics(outputs: DataFrame, folder: str) -> LiveTable:
    """Maintain ``n``, ``correct``, ``accuracy`` and ``loss`` per run, task, epoch and phase."""
    keys = ["run_id", "task", "epoch", "phase"]
    label = F.col("label")
    is_binary = F.col("task") == "binary"
    predicted = F.when(is_binary, scores.binarize("score", 0)).otherwise(
        scores.argmax("logits")
    )
    binary_loss = scores.binary_cross_entropy(F.col("score"), label)
    loss = F.when(is_binary, binary_loss).otherwise(
        scores.cross_entropy("logits", label)
    )
    valid_outputs = outputs.where(is_valid_binary() | is_valid_multiclass())
    metrics = (
        deduplicate_outputs(
            valid_outputs,
            *keys,
            (predicted == label).cast("int").alias("hit"),
            loss.alias("loss"),
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("hit").alias("correct"),
            F.avg("hit").alias("accuracy"),
            F.avg("loss").alias("loss"),
        )
    )
    return write_streaming_aggregate(metrics, keys, folder)


def track_hourly_scoring(outputs: DataFrame, folder: str) -> LiveTable:
    """Maintain the error count, class counts and mean probability per run and UTC hour."""
    # Truncate the Unix timestamp directly, because ``date_trunc`` depends on the session time zone.
    logged_micros = F.unix_micros("logged_at")
    hour = F.timestamp_micros(
        logged_micros - F.pmod(logged_micros, MICROSECONDS_PER_HOUR)
    ).alias("hour_start")
    scored = with_prediction(
        deduplicate_outputs(
            outputs.where(F.col("task") == "binary"), "run_id", hour, "score"
        )
    )
    keys = ["run_id", "hour_start"]
    return write_streaming_aggregate(
        scored.groupBy(keys).agg(*outcome_counts()), keys, folder
    )


def epoch_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all model outputs and return accuracy and loss per run, task, epoch and phase."""
    outputs = replay_table(
        spark, sf_dir, "step_outputs", without=["batch_idx", "sample_id"]
    )
    return track_epoch_metrics(
        outputs, create_scratch_folder(spark, "stream")
    ).catch_up()


def hourly_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all model outputs and return binary scoring metrics per run and hour."""
    outputs = replay_table(
        spark, sf_dir, "step_outputs", without=["batch_idx", "sample_id", "logits"]
    )
    return track_hourly_scoring(
        outputs, create_scratch_folder(spark, "stream")
    ).catch_up()
