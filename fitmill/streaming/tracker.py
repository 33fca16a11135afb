"""Live views of the experiment tracker: latest readings, series overviews and early-stop verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.stopping import DEFAULT_PATIENCE, replay_early_stopping_max_mode
from fitmill.operators.tracking import SERIES_KEYS
from fitmill.sinks.tables import KeyedTable, VersionedTable
from fitmill.sources.tables import METRIC_COLUMNS
from fitmill.storage import create_scratch_folder
from fitmill.streaming.feeds import replay_table
from fitmill.streaming.live import (
    LiveTable,
    foreach_batch_writer,
    write_streaming_aggregate,
)


def track_latest_readings(reports: DataFrame, folder: str) -> LiveTable:
    """Append deduplicated reports to ``history`` and upsert the latest per series and iteration into ``latest``."""
    spark = reports.sparkSession
    keys = [*SERIES_KEYS, "iteration"]
    history = VersionedTable(spark, f"{folder}/history")
    latest = KeyedTable(
        spark, f"{folder}/latest", keys, precedence=F.struct("reported_at", "report_id")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = history.append(batch_df, f"delivery {batch_id}")
        latest.merge(appended_df.select(*keys, "report_id", "reported_at", "reading"))

    return LiveTable(
        foreach_batch_writer(
            reports.dropDuplicates(["report_id"]), folder, upsert_batch
        ),
        latest.read,
    )


def track_series(reports: DataFrame, folder: str) -> LiveTable:
    """Maintain the count, minimum, maximum and latest value of each series' finite readings."""
    summary_df = (
        reports.where(is_finite("reading"))
        .dropDuplicates(["report_id"])
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("reports"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.max("iteration").alias("last_iteration"),
            F.max_by(
                "reading", F.struct("iteration", "reported_at", "report_id")
            ).alias("last_reading"),
        )
    )
    return write_streaming_aggregate(summary_df, SERIES_KEYS, folder)


def track_early_stops(
    log: DataFrame, folder: str, patience: int = DEFAULT_PATIENCE
) -> LiveTable:
    """Maintain each run's early-stopping decision based on validation F1; late log lines may revise it.

    Metrics are stored by run and epoch rather than as one state value per run, so a run of any length
    is distributed across the cluster. Only the runs in the current micro-batch are re-evaluated.
    """
    epochs = KeyedTable(
        log.sparkSession, f"{folder}/epochs", ["run_id", "epoch"], precedence="line_no"
    )
    decisions = KeyedTable(log.sparkSession, f"{folder}/verdicts", ["run_id"])

    def update_decisions(batch_df: DataFrame, _: int) -> None:
        stops_df = replay_early_stopping_max_mode(
            epochs.read_for(epochs.merge(batch_df)), patience
        )
        decisions.merge(
            stops_df.select(
                "run_id",
                "stop_epoch",
                "best_epoch",
                F.col("best_value").alias("best_f1"),
            )
        )

    metrics_df = log.where(F.col("epoch").isNotNull() & F.col("valid_f1").isNotNull())
    metrics_df = metrics_df.select(
        "run_id", "epoch", "line_no", F.col("valid_f1").alias("value")
    )
    return LiveTable(
        foreach_batch_writer(metrics_df, folder, update_decisions), decisions.read
    )


def scalar_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all reports and return the latest reading per run, chart, series and iteration."""
    reports = replay_table(spark, sf_dir, "scalar_reports")
    return track_latest_readings(
        reports, create_scratch_folder(spark, "stream")
    ).catch_up()


def scalar_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all reports and return the minimum, maximum and latest reading of each series."""
    reports = replay_table(spark, sf_dir, "scalar_reports")
    return track_series(reports, create_scratch_folder(spark, "stream")).catch_up()


def early_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the full metric log and report whether each run's validation F1 has stopped improving."""
    log = replay_table(
        spark,
        sf_dir,
        "metric_log",
        without=[name for name in METRIC_COLUMNS if name != "valid_f1"],
    )
    return track_early_stops(log, create_scratch_folder(spark, "stream")).catch_up()
