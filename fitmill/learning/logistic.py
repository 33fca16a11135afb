"""A class-weighted, L2-regularised logistic regression head, fitted with Spark ML."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.arrays import Tensors
from fitmill.functions.scores import sigmoid
from fitmill.operators.labels import class_counts


@dataclass(frozen=True)
class LogisticHead:
    """A fitted logistic regression head.

    ``objectives`` holds the mean weighted loss plus the L2 penalty, at initialisation and after each iteration.
    """

    coefficients: np.ndarray
    intercept: float
    pos_weight: float
    objectives: list[float]

    def tensors(self) -> Tensors:
        """Return the coefficients and intercept as arrays for serialisation."""
        return {
            "coefficients": self.coefficients,
            "intercept": np.array(self.intercept),
        }

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of the positive class (target 1)."""
        terms = F.zip_with(
            features,
            F.lit(self.coefficients.tolist()),
            lambda feature, coefficient: feature * coefficient,
        )
        return sigmoid(
            F.aggregate(terms, F.lit(self.intercept), lambda logit, term: logit + term)
        )


def fit_logistic_head(
    train_df: DataFrame, l2_penalty: float = 0.005
) -> LogisticHead | None:
    """Minimise the mean loss of ``target`` given ``features``, plus ``l2_penalty`` times the squared coefficients.

    Positive rows are weighted by the ratio of negatives to positives. Returns None if either class is missing,
    because no optimum exists in that case.
    """
    num_negatives, num_positives = train_df.agg(*class_counts()).first()
    if not num_negatives or not num_positives:
        return None
    pos_weight = num_negatives / num_positives
    # Spark ML divides the loss by the sum of weights, not the number of rows, and halves the penalty.
    mean_weight = 2 * num_negatives / (num_negatives + num_positives)
    weighted_df = train_df.select(
        "target",
        array_to_vector(F.col("features")).alias("vector"),
        F.when(F.col("target") == 1, pos_weight).otherwise(1.0).alias("weight"),
    )
    model = LogisticRegression(
        featuresCol="vector",
        labelCol="target",
        weightCol="weight",
        regParam=2 * l2_penalty / mean_weight,
        standardization=False,
        tol=1e-10,
        maxIter=1000,
    ).fit(weighted_df)
    objectives = [value * mean_weight for value in model.summary.objectiveHistory]
    return LogisticHead(
        model.coefficients.toArray(), model.intercept, pos_weight, objectives
    )
