"""Document quality metrics and rule failure bitmasks, implemented with built-in Spark functions only.

Metrics are computed once, in the scan stage. Each rule maps to one bit of ``failed_bits``. A policy
is a pair of bitmasks, so a stored metrics table can be re-evaluated, and each rule's impact measured,
without rereading the texts.

Rows are evaluated independently: duplicate rows get identical metrics, and empty input gives an empty result.
A null or empty text has no words and fails ``too_short``. Texts are never truncated.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    split_words,
    sanitize_text,
    with_column_evaluated_once,
)

# Failure condition per rule. A rule's position is its bit index in stored metrics, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "broken_characters": "100 * n_broken > word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "exclamations": "100 * n_exclamations > 10 * n_words",
}
# Metrics computed by counting regex matches.
COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_letterless_words": rf"(?<![^{WHITESPACE}])[^{WHITESPACE}\p{{L}}]++(?![^{WHITESPACE}])",
    "n_capitals": r"\p{Lu}",
    "n_broken": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
    "n_exclamations": "!",
}
BULLETS = ("-", "*", "•", "‣", "◦")
ELLIPSES = ("...", "…")


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warning`` rules."""

    version: int
    fatal: tuple[str, ...]
    warning: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        warning_count = F.bit_count(failed_bits.bitwiseAND(rule_bitmask(self.warning)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbols",
        "letterless_words",
        "capitals",
        "broken_characters",
    ),
    warning=(
        "repeated_lines",
        "word_length",
        "bullet_lines",
        "trailing_off_lines",
        "exclamations",
    ),
)


def compute_quality_metrics(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document with its key, quality metrics and ``failed_bits``."""
    return _evaluate_documents(docs, F.col(key_col), text_col).withColumnRenamed(
        "doc", key_col
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns to a metrics table."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col("failed_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass the policy, unchanged. Metrics are computed inline to avoid a shuffle."""
    return (
        _evaluate_documents(docs, F.struct("*"), text_col)
        .where(policy.keeps(F.col("failed_bits")))
        .select("doc.*")
    )


def compute_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each rule with failures, count them and the extra documents and words that would be kept without the rule.

    ``ever_with`` and ``always_with`` are the bitwise OR and AND of ``failed_bits`` over the documents failing the rule.
    """
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    rules = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"), F.lit(rule_bitmask([rule])).alias("bit")
            )
            for rule in RULES
        )
    )
    failures_df = (
        _aggregate_by_failure_mask(metrics_df)
        .select("*", F.inline(rules))
        .where(failed_bits.bitwiseAND(rule_bit) != 0)
    )
    newly_kept = (
        policy.keeps(failed_bits.bitwiseXOR(rule_bit)) & ~policy.keeps(failed_bits)
    ).cast("long")
    return failures_df.groupBy("rule").agg(
        F.sum("n_docs").alias("n_failing"),
        F.sum(newly_kept * F.col("n_docs")).alias("n_rescued"),
        F.sum(newly_kept * F.col("n_words")).alias("words_rescued"),
        F.bit_or(failed_bits).alias("ever_with"),
        F.bit_and(failed_bits).alias("always_with"),
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words, grouped by whether the old and new policies keep them."""
    failed_bits = F.col("failed_bits")
    grouped = _aggregate_by_failure_mask(metrics_df).groupBy(
        old_policy.keeps(failed_bits).alias("kept_before"),
        new_policy.keeps(failed_bits).alias("kept_after"),
    )
    return grouped.agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _aggregate_by_failure_mask(metrics_df: DataFrame) -> DataFrame:
    """Count documents and words for each combination of failed rules."""
    return metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _evaluate_documents(
    docs: DataFrame, passthrough_col: Column, text_col: str
) -> DataFrame:
    """Compute each document's metrics and ``failed_bits``, retaining ``passthrough_col`` as ``doc``."""
    df = with_column_evaluated_once(
        docs.select(passthrough_col.alias("doc"), F.col(text_col).alias("text")),
        "text",
        sanitize_text("text"),
    )
    df = with_column_evaluated_once(df, "words", split_words("text"))
    df = with_column_evaluated_once(df, "windows", _sorted_trigrams(F.col("words")))
    df = with_column_evaluated_once(
        df,
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metrics = _metric_columns(
        F.col("text"), F.col("words"), F.col("windows"), F.col("lines")
    )
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    df = with_column_evaluated_once(df, "measured", metrics_struct).select(
        "doc", "measured.*"
    )
    rule_bits = (
        F.expr(condition).cast("long") * rule_bitmask([rule])
        for rule, condition in RULES.items()
    )
    failed_bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), rule_bits)
    return df.withColumn("failed_bits", failed_bits)


def _metric_columns(
    text: Column, words: Column, trigrams: Column, lines: Column
) -> dict[str, Column]:
    def starts_with_bullet(line: Column) -> Column:
        return F.left(F.ltrim(line), F.lit(1)).isin(*BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        ascii_match, unicode_match = (
            F.rtrim(line, F.lit(" \t\r")).endswith(suffix) for suffix in ELLIPSES
        )
        return ascii_match | unicode_match

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(trigrams),
        "n_bullet_lines": F.size(F.filter(lines, starts_with_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in COUNT_PATTERNS.items()
        },
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [F.slice(words, start, num_trigrams) for start in (1, 2, 3)]
    positions = F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams)
    return F.sort_array(F.arrays_zip(*shifted_words, positions))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def equals_previous(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        return (
            (trigram["2"] == previous["2"])
            & (trigram["1"] == previous["1"])
            & (trigram["0"] == previous["0"])
        )

    def get_repeated_positions(trigram: Column, index: Column) -> Column:
        starts = trigram["3"], F.get(trigrams, index - 1)["3"]
        return F.when(
            equals_previous(trigram, index),
            F.array(*(start + k for start in starts for k in range(3))),
        )

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(trigrams, get_repeated_positions)))
        )
    )
