"""Transformations for experiment tracking data: parameters, metric logs, curves and scalar values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.text import is_secret, mask
from fitmill.operators.ranks import (
    BLOCK_COLUMN,
    epoch_block,
    skew_join,
    range_block,
    with_prefix_sums,
)

SERIES_KEYS = ("run_id", "title", "series")


def mask_secrets(params: DataFrame) -> DataFrame:
    """Add an ``is_secret`` flag based on the ``param`` name, and mask ``setting`` in flagged rows."""
    is_secret_param = is_secret("param")
    masked = F.when(is_secret_param, mask("setting")).otherwise(F.col("setting"))
    return params.withColumns({"is_secret": is_secret_param, "setting": masked})


def get_masked_params(runs: DataFrame) -> DataFrame:
    """Return one row per run and non-null parameter name, keeping the last value of duplicates.

    Secrets are masked before the shuffle, so they reach neither shuffle files nor the result.
    """
    exploded = runs.select("run_id", F.posexplode("params").alias("position", "entry"))
    masked = mask_secrets(
        exploded.select("run_id", "position", "entry.*").where(
            F.col("param").isNotNull()
        )
    )
    return masked.groupBy("run_id", "param", "is_secret").agg(
        F.max_by("setting", "position").alias("setting")
    )


def last_param_value(name: str) -> Column:
    """Return the last value for ``name`` in a run's ``params``, or null if there is none."""
    return F.try_element_at(
        F.filter("params", lambda entry: entry["param"] == name), F.lit(-1)
    )["setting"]


def last_logged_value(metric: str) -> Column:
    """Aggregate to the last non-null value by ``line_no``, so a resumed run's later lines take precedence."""
    return F.max_by(metric, F.when(F.col(metric).isNotNull(), F.col("line_no")))


def merge_epoch_lines(log: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Merge sparse log lines into one row per run and epoch."""
    return (
        log.where(F.col("epoch").isNotNull())
        .groupBy("run_id", "epoch")
        .agg(
            F.count_distinct("line_no").alias("line_count"),
            F.max("step").alias("step"),
            *(last_logged_value(metric).alias(metric) for metric in metrics),
        )
    )


def build_sparse_epoch_log(
    phase_metrics: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Build a sparse wide-format log ordered by ``keys``: a row of valid_ columns, then a row of train_ columns."""
    phase = F.col("phase")
    metric_cols = [
        F.when(phase == name, F.col(metric)).alias(f"{name}_{metric}")
        for name in ("train", "valid")
        for metric in sorted(metrics)
    ]
    return (
        phase_metrics.where(phase.isin("train", "valid"))
        .orderBy(*keys, phase.desc())
        .select(*keys, *metric_cols)
    )


def get_monitored_values(
    runs: DataFrame, log: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return the run columns plus ``epoch`` and ``value`` for each epoch that logged the run's ``monitor`` metric.

    The log is aggregated to one row per epoch before the join. Runs with an unknown monitor or mode
    are excluded.
    """
    monitored_runs = runs.where(
        F.col("monitor").isin(*metrics) & F.col("monitor_mode").isin("max", "min")
    )
    value = F.try_element_at(
        F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics)), F.col("monitor")
    )
    merged_log, raw_log = (
        df.withColumn(BLOCK_COLUMN, epoch_block())
        for df in (merge_epoch_lines(log, metrics), log)
    )
    epochs = skew_join(merged_log, monitored_runs, "run_id", cells_from=raw_log)
    return epochs.select(*runs.columns, "epoch", value.alias("value")).where(
        F.col("value").isNotNull()
    )


def build_learning_curves(log: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Build an indexed series of points per run and metric, skipping null and NaN values."""
    metric_cols = [
        F.nanvl(metric, F.lit(None).cast("double")).alias(metric) for metric in metrics
    ]
    lines = log.select("run_id", "line_no", "epoch", *metric_cols).distinct()
    lines = lines.withColumn(BLOCK_COLUMN, range_block(log, "line_no"))
    # Index the points before unpivoting so each line is sorted once, not once per metric.
    non_null_flags = {
        f"{metric}_no": F.col(metric).isNotNull().cast("int") for metric in metrics
    }
    indexed = with_prefix_sums(lines, ["run_id"], ["line_no"], non_null_flags)
    series = [
        F.struct(
            F.lit(metric).alias("series"),
            F.col(f"{metric}_no").cast("int").alias("point_no"),
            "epoch",
            F.col(metric).alias("reading"),
        )
        for metric in metrics
    ]
    return indexed.select("run_id", F.inline(F.array(series))).where(
        F.col("reading").isNotNull()
    )


def explode_eval_curves(runs: DataFrame) -> DataFrame:
    """Explode each run's ``eval_curves`` into one row per non-null point, with its curve index and iteration."""
    curves = runs.select(
        "run_id", F.posexplode("eval_curves").alias("curve_no", "curve")
    )
    points = curves.select(
        "run_id",
        "curve_no",
        "curve.metric",
        F.posexplode("curve.points").alias("iteration", "reading"),
    )
    return points.where(F.col("reading").isNotNull()).select(
        "run_id", "curve_no", "iteration", "metric", "reading"
    )


def downsample_series(df: DataFrame, index_col: str, n: int) -> DataFrame:
    """Downsample a series to the epochs or steps whose index is a multiple of ``n``."""
    if n < 1:
        raise ValueError(f"n must be positive, not {n}")
    return df.where(F.col(index_col) % n == 0)
