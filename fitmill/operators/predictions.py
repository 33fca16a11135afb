"""Reports on scored files: rows with ``probability``, ``prediction`` and, for failures, an ``error``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import finite_or_null
from fitmill.functions.scores import binarize, sigmoid
from fitmill.operators.ranks import top_n_per_group


def with_prediction(outputs: DataFrame) -> DataFrame:
    """Replace the logit ``score`` with ``probability`` and ``prediction``; both are null unless it is finite."""
    logit = finite_or_null("score")
    return outputs.withColumns(
        {"probability": sigmoid(logit), "prediction": binarize(logit, 0)}
    ).drop("score")


def status_text() -> Column:
    """Return 'success', or 'error: ' followed by the error message."""
    return F.coalesce(F.concat(F.lit("error: "), F.col("error")), F.lit("success"))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``errors``, ``class_0``, ``class_1`` and ``mean_probability``.

    Rows with a null prediction count as errors.
    """
    prediction = F.col("prediction")
    return [
        F.count_if(prediction.isNull()).alias("errors"),
        F.count_if(prediction == 0).alias("class_0"),
        F.count_if(prediction == 1).alias("class_1"),
        F.avg("probability").alias("mean_probability"),
    ]


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single-row summary of the file count and prediction outcomes."""
    return predictions.agg(
        F.count("*").alias("files"),
        F.count("prediction").alias("succeeded"),
        *outcome_counts()
    )


def select_scoring_examples(predictions: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` successes and ``n`` errors by ``filename``, with ``outcome`` and rank (``place``)."""
    outcome = F.when(F.col("prediction").isNull(), "error").otherwise("success")
    examples = top_n_per_group(
        predictions.withColumn("outcome", outcome), ["outcome"], ["filename"], n
    )
    return examples.select("outcome", "place", *predictions.columns)
