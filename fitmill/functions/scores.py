"""Numerically stable conversion of logits to probabilities, predictions and losses."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column

# Without a cap, a probability of exactly 0 would give an infinite loss.
MAX_LOG_LOSS = 100.0


def sigmoid(logit: Column | str) -> Column:
    """Convert a logit to the probability of class 1."""
    return 1.0 / (1.0 + F.exp(-as_column(logit).cast("double")))


def softplus(logit: Column) -> Column:
    """Compute ``ln(1 + e^logit)`` without overflowing for any finite logit."""
    logit = logit.cast("double")
    return F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))


def binarize(value: Column | str, threshold: float) -> Column:
    """Return 1 if the value strictly exceeds the threshold, else 0; nulls are preserved."""
    return (as_column(value) > threshold).cast("int")


def binary_cross_entropy(logit: Column, label: Column) -> Column:
    """Compute the binary cross-entropy loss of a logit against a label of 0 or 1."""
    return softplus(F.when(label == 1, -logit).otherwise(logit))


def capped_log_loss(probability: Column) -> Column:
    """Compute ``-ln(probability)``, capped at ``MAX_LOG_LOSS``."""
    # The logarithm of 0 is null in Spark, and ``least`` skips nulls.
    return F.least(0.0 - F.log(probability), F.lit(MAX_LOG_LOSS))


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array of finite numbers, otherwise false or null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    return (
        ~F.array_contains(values, math.nan)
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def softmax(logits: Column | str) -> Column:
    """Convert logits to class probabilities in double precision."""
    exp_logits = _shifted_exp(logits)
    return _bind_once(
        exp_logits,
        lambda exps: _bind_once(
            _array_sum(exps), lambda total: F.transform(exps, lambda x: x / total)
        ),
    )


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Compute the negative log of the softmax probability at index ``label``."""
    logit_gap = F.array_max(logits).cast("double") - F.get(
        logits, as_column(label)
    ).cast("double")
    return F.log(_array_sum(_shifted_exp(logits))) + logit_gap


def _shifted_exp(logits: Column | str) -> Column:
    max_logit = F.array_max(logits).cast("double")
    return _bind_once(
        max_logit, lambda shift: F.transform(logits, lambda logit: F.exp(logit - shift))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), fn)[0]
