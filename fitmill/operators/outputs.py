"""Select valid, deduplicated rows from a log of model outputs.

The log may contain duplicate rows. Each function projects the requested columns before
deduplicating, so logit arrays are only shuffled when the caller needs them. All functions also
support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.scores import all_finite

EPOCH_KEYS = ("run_id", "epoch", "phase")
BATCH_KEYS = (*EPOCH_KEYS, "batch_idx")


def is_valid_binary() -> Column:
    """Check for a binary output with a label of 0 or 1 and a finite logit."""
    return (F.col("task") == "binary") & F.col("label").isin(0, 1) & is_finite("score")


def is_valid_multiclass() -> Column:
    """Check for a multiclass output whose logits are all finite and whose label is a valid index into them."""
    label_in_range = (F.col("label") >= 0) & (F.col("label") < F.size("logits"))
    return (F.col("task") == "multiclass") & label_in_range & all_finite("logits")


def deduplicate_outputs(
    outputs: DataFrame, *columns: Column | str, order: WindowSpec | None = None
) -> DataFrame:
    """Select ``output_id`` and the given columns, then drop duplicate rows.

    If ``order`` is given, the window must cover all these columns, and a batch DataFrame is deduplicated by sorting
    instead of hashing. This saves a shuffle when the caller needs the rows in that order anyway.
    """
    projected = outputs.select("output_id", *columns)
    if order is not None:
        is_first = F.row_number().over(order) == F.rank().over(order)
        return (
            projected.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first")
        )
    # Rows with the same ID are identical. Batch queries hash-aggregate whole rows; streams keep only IDs in state.
    return (
        projected.dropDuplicates(["output_id"])
        if outputs.isStreaming
        else projected.distinct()
    )


def deduplicate_outputs_by_key(outputs: DataFrame) -> DataFrame:
    """Deduplicate full output rows on their key columns to avoid the cost of hashing logits."""
    # The ID alone would suffice, but Spark can only push down later filters on the deduplication columns.
    return outputs.dropDuplicates(["output_id", *BATCH_KEYS])


def select_binary_outputs(
    outputs: DataFrame, *keys: str, small_groups: bool = False
) -> DataFrame:
    """Select valid, deduplicated binary outputs with ``label`` and ``score``.

    With ``small_groups`` (batch only), each group of ``keys`` is placed in a single partition and sorted by score.
    """
    order = (
        Window.partitionBy(*keys).orderBy("score", "label", "output_id")
        if small_groups
        else None
    )
    return deduplicate_outputs(
        outputs.where(is_valid_binary()), *keys, "label", "score", order=order
    )


def select_multiclass_outputs(outputs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns from valid multiclass outputs and drop duplicates."""
    return deduplicate_outputs(outputs.where(is_valid_multiclass()), *columns)
