"""Model selection: best epochs, early stopping and run leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.operators import metrics, stopping, tracking
from fitmill.operators.outputs import select_binary_outputs
from fitmill.operators.ranks import top_n_per_group
from fitmill.sources.tables import METRIC_COLUMNS, read_table

BOOSTING_PATIENCE = 50


def best_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's best epoch by its monitored metric, along with its last epoch."""
    runs = read_table(spark, sf_dir, "training_runs").select(
        "run_id", "monitor", "monitor_mode"
    )
    return stopping.find_best_epochs(_read_monitored_values(runs, sf_dir), "monitor")


def early_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's early stopping epoch, its best epoch up to that point, and the epoch count after the stop."""
    patience = F.when(F.col("patience") >= 1, F.col("patience")).otherwise(
        stopping.DEFAULT_PATIENCE
    )
    runs = read_table(spark, sf_dir, "training_runs").select(
        "run_id", "monitor", "monitor_mode", patience.alias("patience")
    )
    return stopping.replay_early_stopping(_read_monitored_values(runs, sf_dir)).drop(
        "epochs"
    )


def leaderboard(spark: SparkSession, sf_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` runs for each experiment and monitored metric, with their learning rates."""
    group_keys = ["experiment", "monitor", "monitor_mode"]
    learning_rate = tracking.last_param_value("learning_rate").alias("learning_rate")
    runs = read_table(spark, sf_dir, "training_runs").select(
        "run_id", *group_keys, learning_rate
    )
    best_epochs = stopping.find_best_epochs(
        _read_monitored_values(runs, sf_dir), *group_keys, "learning_rate"
    )
    ranked = top_n_per_group(
        best_epochs,
        group_keys,
        [stopping.signed_metric("best_value").desc(), "run_id"],
        top_n,
    )
    return ranked.select(
        *group_keys, "place", "run_id", "best_epoch", "best_value", "learning_rate"
    )


def boosting_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each boosting run's early stopping round and best round by validation loss, with a patience of 50."""
    losses = F.get(F.filter("eval_curves", lambda curve: curve["metric"] == "loss"), 0)[
        "points"
    ]
    stop_result = stopping.loss_curve_early_stop(losses, BOOSTING_PATIENCE)
    return (
        read_table(spark, sf_dir, "training_runs")
        .select("run_id", F.inline(F.array(stop_result)))
        .dropna(subset="best_round")
    )


def select_from_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay model selection from raw validation outputs, recomputing the logged F1, stop epoch and best epoch."""
    keys = ["run_id", "epoch", "batch_idx"]
    outputs = select_binary_outputs(
        read_table(spark, sf_dir, "step_outputs").where(F.col("phase") == "valid"),
        *keys
    )
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    batch_metrics = metrics.binary_confusion(outputs, keys).withColumns(
        {"n": n, "f1": metrics.binary_rates()["f1"]}
    )
    # Round so that floating-point summation order cannot turn a tie into an improvement.
    epoch_metrics = metrics.batch_weighted_means(
        batch_metrics, keys[:2], ["f1"]
    ).withColumn("value", F.round("f1", 9))
    return (
        stopping.replay_early_stopping_max_mode(epoch_metrics)
        .withColumnRenamed("best_value", "best_f1")
        .drop("epochs_after")
    )


def _read_monitored_values(runs: DataFrame, sf_dir: str) -> DataFrame:
    return tracking.get_monitored_values(
        runs, read_table(runs.sparkSession, sf_dir, "metric_log"), METRIC_COLUMNS
    )
