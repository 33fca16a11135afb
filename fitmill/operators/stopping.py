"""Best-epoch selection and early stopping over logged epochs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.ranks import BLOCK_COLUMN, preceding_rows_window, epoch_block

DEFAULT_PATIENCE = 3


def signed_metric(value: Column | str = "value") -> Column:
    """Negate the monitored value when ``monitor_mode`` is 'min', so that higher is always better."""
    return F.when(F.col("monitor_mode") == "min", F.negative(value)).otherwise(
        F.positive(value)
    )


def find_best_epochs(epoch_metrics: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each run's best and last finite ``value`` with their epochs; ties for best go to the earliest epoch."""
    sort_key = F.struct(signed_metric(), -F.col("epoch").cast("long"))
    return (
        epoch_metrics.where(is_finite("value"))
        .groupBy("run_id", *passthrough_cols)
        .agg(
            F.max_by("epoch", sort_key).alias("best_epoch"),
            F.max_by("value", sort_key).alias("best_value"),
            F.max("epoch").alias("last_epoch"),
            F.max_by("value", "epoch").alias("last_reading"),
        )
    )


def replay_early_stopping(epoch_metrics: DataFrame) -> DataFrame:
    """Replay early stopping over one row per ``run_id`` and ``epoch``.

    Each row has a ``value`` and its run's ``monitor_mode`` and ``patience``. An epoch improves if its
    value is strictly better than all earlier values. A run stops at a non-finite value, or after
    ``patience`` consecutive epochs without improvement. Returns one row per run with ``epochs``,
    ``stop_epoch`` (null if it never stops), ``best_epoch`` and ``best_value`` as of the stop, and
    ``epochs_after``, the number of epochs logged after the stop.
    """
    progress = _with_running_best(epoch_metrics)
    position, best = F.col("position"), F.col("best")
    should_stop = ~is_finite("value") | (
        position - best["position"] >= F.col("patience")
    )
    run_summaries = progress.groupBy("run_id").agg(
        F.count("*").alias("epochs"),
        F.min_by(
            F.struct("epoch", position, best), F.when(should_stop, position)
        ).alias("stop"),
        F.max(best).alias("overall"),
    )
    final_best = F.when(F.col("stop").isNull(), F.col("overall")).otherwise(
        F.col("stop.best")
    )
    return run_summaries.select(
        "run_id",
        "epochs",
        F.col("stop.epoch").alias("stop_epoch"),
        final_best["epoch"].alias("best_epoch"),
        final_best["value"].alias("best_value"),
        F.zeroifnull(F.col("epochs") - F.col("stop.position")).alias("epochs_after"),
    )


def replay_early_stopping_max_mode(
    epoch_metrics: DataFrame, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Apply ``replay_early_stopping`` with 'max' mode and the same ``patience`` for every run."""
    return replay_early_stopping(
        epoch_metrics.withColumns(
            {"monitor_mode": F.lit("max"), "patience": F.lit(patience)}
        )
    )


def loss_curve_early_stop(losses: Column, patience: int) -> Column:
    """Replay early stopping on a loss array; return a struct with ``stop_round``, ``best_round`` and ``best_loss``.

    Null and non-finite losses count as rounds without improvement.
    """

    def make_state(
        rounds: Column, stop_round: Column, best_round: Column, best_loss: Column
    ) -> Column:
        return F.struct(
            rounds.alias("rounds"),
            stop_round.alias("stop_round"),
            best_round.alias("best_round"),
            best_loss.alias("best_loss"),
        )

    def update_state(acc: Column, loss: Column) -> Column:
        round_idx = acc["rounds"]
        stop_round = acc["stop_round"]
        best_round = acc["best_round"]
        best_loss = acc["best_loss"]
        improved = (
            stop_round.isNull()
            & is_finite(loss)
            & (best_loss.isNull() | (loss < best_loss))
        )
        unimproved_state = make_state(
            round_idx + 1,
            F.coalesce(
                stop_round, F.when(round_idx - best_round >= patience, round_idx)
            ),
            best_round,
            best_loss,
        )
        return F.when(
            improved, make_state(round_idx + 1, stop_round, round_idx, loss)
        ).otherwise(unimproved_state)

    null = F.lit(None)
    return F.aggregate(
        losses,
        make_state(F.lit(0), null.cast("int"), null.cast("int"), null.cast("double")),
        update_state,
    )


def _with_running_best(epoch_metrics: DataFrame) -> DataFrame:
    """Add each epoch's ``position`` in its run and the running ``best`` epoch, computed block by block."""
    block_keys = ["run_id", BLOCK_COLUMN]
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("position")
    best = F.col("best")
    offset = F.col("offset")
    # Structs compare field by field, so max picks the highest signed metric, then the earliest epoch.
    candidate = F.struct(
        signed_metric().alias("merit"),
        (-F.col("epoch").cast("long")).alias("age"),
        "epoch",
        "value",
        position,
    )
    block_progress = (
        epoch_metrics.withColumn(BLOCK_COLUMN, epoch_block())
        .withColumn("position", F.row_number().over(running_window).cast("long"))
        .withColumn(
            "best", F.max(F.when(is_finite("value"), candidate)).over(running_window)
        )
    )
    preceding_blocks = preceding_rows_window(["run_id"], [BLOCK_COLUMN])
    best_with_offset = best.withField("position", best["position"] + offset)
    block_offsets = (
        block_progress.groupBy(block_keys)
        .agg(F.count("*").alias("epochs"), F.max(best).alias("best"))
        .withColumn("offset", F.zeroifnull(F.sum("epochs").over(preceding_blocks)))
        .select(
            *block_keys,
            offset,
            F.max(best_with_offset).over(preceding_blocks).alias("best_before")
        )
    )
    return block_progress.join(block_offsets, block_keys).withColumns(
        {
            "position": position + offset,
            "best": F.greatest(best_with_offset, F.col("best_before")),
        }
    )
