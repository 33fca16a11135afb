"""Ingest and transform experiment tracking logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.durations import (
    format_duration,
    split_duration,
    duration_words,
    parse_seconds,
)
from fitmill.operators import tracking
from fitmill.sinks.loads import LoadedTable
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.metric_files import parse_metric_files
from fitmill.sources.tables import METRIC_COLUMNS, read_table
from fitmill.storage import create_scratch_folder


def load_metric_files(runs: DataFrame, path: str) -> LoadedTable:
    """Load each run's ``metrics_csv`` into the typed table at ``path``. Reloading a run replaces its rows."""
    table = LoadedTable(runs.sparkSession, path, "run_id")
    runs_with_metrics = runs.where(F.col("metrics_csv").isNotNull())
    table.load(runs_with_metrics, parse_metric_files(runs_with_metrics))
    return table


def log_boosting_curves(runs: DataFrame, run_folder: RunFolder) -> DataFrame:
    """Append curve points that have not been logged yet and return the full table."""
    table = run_folder.table("boosting_curves")
    points = tracking.explode_eval_curves(runs)
    if table.exists():
        points = points.join(
            table.read(), ["run_id", "curve_no", "iteration"], "left_anti"
        )
    table.append(points)
    return table.read()


def metric_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw metric files of all runs and return one typed row per line, with its status."""
    return load_metric_files(
        read_table(spark, sf_dir, "training_runs"), create_scratch_folder(spark, "runs")
    ).all_rows()


def masked_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's parameters in long format, with credentials masked."""
    params = tracking.get_masked_params(read_table(spark, sf_dir, "training_runs"))
    return RunFolder.scratch(spark, "runs").write("run_settings", params)


def epoch_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the metric log's train and validation lines into one row per run and epoch."""
    return tracking.merge_epoch_lines(
        read_table(spark, sf_dir, "metric_log"), METRIC_COLUMNS
    )


def learning_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the metric log into one series of indexed points per run and metric, for plotting."""
    return tracking.build_learning_curves(
        read_table(spark, sf_dir, "metric_log"), METRIC_COLUMNS
    )


def boosting_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the evaluation curves of boosting runs, with one row per metric and boosting round."""
    return log_boosting_curves(
        read_table(spark, sf_dir, "training_runs"), RunFolder.scratch(spark, "runs")
    )


def every_nth_step(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Downsample the scalar reports to every ``n``-th epoch or step and remove duplicates."""
    reports = tracking.downsample_series(
        read_table(spark, sf_dir, "scalar_reports"), "iteration", n
    )
    return reports.select(
        "report_id", *tracking.SERIES_KEYS, "iteration", "reading"
    ).distinct()


def durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's elapsed time as total seconds, as hour, minute and second components, and as ``H:MM:SS``."""
    runs = read_table(spark, sf_dir, "training_runs").select(
        "run_id", parse_seconds("elapsed").alias("total_seconds")
    )
    hours, minutes, seconds = split_duration(F.col("total_seconds"))
    return runs.withColumns(
        {
            "hours": hours,
            "minutes": minutes,
            "seconds": seconds,
            "clock": format_duration(F.col("total_seconds")),
        }
    )


def duration_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each run's elapsed time as human-readable text for progress reports, e.g. ``1 h 1 min 1.0 s``."""
    runs = read_table(spark, sf_dir, "training_runs").select(
        "run_id", parse_seconds("elapsed").alias("total_seconds")
    )
    return runs.withColumn("duration_text", duration_words(F.col("total_seconds")))
