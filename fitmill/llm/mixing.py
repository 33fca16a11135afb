"""Temperature-based source mixing using only built-in Spark functions.

A source's weight is its token share raised to an exponent, then normalised: 1 preserves the corpus
distribution and 0 weights all sources equally. The exponent is found by bisection to reach a target
entropy, subject to the per-source epoch limit.

Sampling uses *block permutations*. Each source's documents are hashed into blocks, and each epoch reads
the blocks in a different order. A document is selected if it moves its source closer to its token budget,
so oversized documents are skipped and later ones fill the remainder. The ordering is hash-based, so only each
source's cutoff (the first document to exceed the budget) and the few fillers from there on need computing.
The texts are then replicated or filtered out as they are scanned.

Documents with a null source are treated as one source. Documents with no tokens (null or empty text) are
dropped, and documents are never truncated. Each source's budget is at least the length of its shortest
document, so no source is dropped entirely. A document is skipped if including it would leave the distance to the
budget unchanged. Duplicate rows are all counted and selected together, as are rows with the same key and length.
Empty input produces an empty result.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.defaults import SEED
from fitmill.llm.columns import (
    unique_column_name,
    split_words,
    sanitize_text,
    with_column_evaluated_once,
)
from fitmill.llm.lookups import join_lookup
from fitmill.storage import materialise, passing_folder

BISECTION_STEPS = 50
# Filler candidates of each length are pruned in this many salt buckets before one task merges the top few of each.
FILLER_SALT_BUCKETS = 16


@dataclass(frozen=True)
class MixSettings:
    """Targets and limits for source mixing.

    ``budget`` is the number of output tokens and defaults to the corpus size. ``target_entropy`` is in bits; by
    default it interpolates from the corpus entropy to the uniform entropy by the fraction ``evening``. No source
    is read more than ``max_epochs`` times. A task sorts at most one of a source's ``blocks``.
    """

    budget: int | None = None
    target_entropy: float | None = None
    evening: float = 0.75
    max_epochs: float = 4.0
    blocks: int = 4096
    seed: int = SEED


def mix(
    docs_df: DataFrame,
    settings: MixSettings = MixSettings(),
    source: str = "source",
    key: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Resample the corpus, returning one row per document and ``epoch`` in which it is selected.

    ``tokens`` is the document length and defaults to the word count of ``text``. Also adds ``n_tokens``, the source's
    ``weight`` and ``realised_share`` of output tokens, ``exponent`` and ``progress``. Reading in ``progress``
    order follows each source's block permutations and maintains the source weights throughout.
    """
    tokens_col, hash_col, plan_col, epoch_col = (
        unique_column_name(docs_df, name)
        for name in ("tokens", "draw", "plan", "epoch")
    )
    tokens = F.size(split_words(sanitize_text("text"))) if tokens is None else tokens
    valid_df = with_column_evaluated_once(
        docs_df, tokens_col, tokens.cast("long")
    ).where(F.col(tokens_col) > 0)
    valid_df = valid_df.withColumn(
        hash_col, F.xxhash64(F.lit(settings.seed), key, tokens_col)
    )
    with passing_folder(docs_df.sparkSession, "mix") as temp_dir:
        lengths_df = materialise(
            valid_df.select(source, hash_col, tokens_col).toDF(
                "source", "draw", "tokens"
            ),
            temp_dir,
        )
        budgets_df = materialise(compute_source_budgets(lengths_df, settings), temp_dir)
        cutoffs_df = materialise(
            _with_cutoffs(budgets_df, lengths_df, settings, temp_dir), temp_dir
        )
        plans_df = materialise(_with_fillers(cutoffs_df, lengths_df, settings))
    (output_tokens,) = plans_df.agg(F.sum("delivered")).first()

    joined_df = join_lookup(
        valid_df,
        F.col(source),
        plans_df,
        plan_col,
        salt=F.col(hash_col),
        counts=plans_df,
    )
    plan = F.col(plan_col)
    last_epoch = F.col(plan_col)["whole_epochs"]
    replicated_df = joined_df.withColumn(
        epoch_col, F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_key = _block_sort_key(
        F.col(source),
        F.col(epoch_col),
        F.pmod(hash_col, F.lit(settings.blocks)),
        settings,
    )
    is_filler = F.array_contains(plan["fillers"], F.col(hash_col))
    is_selected = (
        (F.col(epoch_col) < last_epoch)
        | _precedes_cutoff(plan, sort_key, F.col(hash_col))
        | is_filler
    )
    progress = F.try_divide(
        _epoch_progress(F.col(epoch_col), sort_key),
        _epoch_progress(last_epoch, plan["stop_turn"]),
    )
    output_cols = {
        "epoch": F.col(epoch_col),
        "n_tokens": F.col(tokens_col),
        "weight": plan["weight"],
        "realised_share": F.try_divide(plan["delivered"], F.lit(output_tokens or 0)),
        "exponent": plan["exponent"],
        "progress": F.least(progress, F.lit(1.0)),
    }
    return (
        replicated_df.where(is_selected)
        .withColumns(output_cols)
        .drop(tokens_col, hash_col, plan_col, epoch_col)
    )


def compute_source_budgets(
    lengths_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the ``weight`` and token ``budget`` of each source (``key``) from rows of ``source`` and ``tokens``."""
    totals_df = lengths_df.groupBy("source").agg(
        F.sum("tokens"), F.count("*"), F.min("tokens")
    )
    totals_df = totals_df.toDF("key", "tokens", "count", "shortest")
    # Collect one row per distinct source size. A corpus of T tokens has fewer than sqrt(2 T) distinct sizes.
    size_counts = dict(totals_df.groupBy("tokens").agg(F.count("*")).collect())
    budget = (
        sum(size * count for size, count in size_counts.items())
        if settings.budget is None
        else settings.budget
    )
    exponent = find_exponent(size_counts, budget, settings) if size_counts else 1.0
    weight = F.pow("tokens", exponent) / (_normaliser(size_counts, exponent) or 1.0)
    source_budget = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * settings.max_epochs)
    )
    source_budget = F.greatest(source_budget, "shortest") if budget else source_budget
    return totals_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": source_budget.cast("long"),
        }
    )


def find_exponent(
    size_counts: Mapping[int, int], budget: int, settings: MixSettings
) -> float:
    """Find the largest exponent that reaches the target entropy, increasing it if needed to satisfy the epoch limit.

    ``size_counts`` maps each source size in tokens to the number of sources of that size.
    """

    def compute_entropy(exponent: float) -> float:
        normaliser = _normaliser(size_counts, exponent)
        weights = (
            (size**exponent / normaliser, count) for size, count in size_counts.items()
        )
        return -math.fsum(
            count * weight * math.log2(weight) for weight, count in weights
        )

    def within_epoch_limit(exponent: float) -> bool:
        return budget * min(size_counts) ** (
            exponent - 1
        ) <= settings.max_epochs * _normaliser(size_counts, exponent)

    if not within_epoch_limit(1.0):
        raise ValueError(
            f"a budget of {budget} tokens needs more than {settings.max_epochs} epochs of the corpus"
        )
    target = settings.target_entropy
    if target is None:
        target = compute_entropy(1.0) + settings.evening * (
            compute_entropy(0.0) - compute_entropy(1.0)
        )
    return max(
        _bisect(lambda exponent: compute_entropy(exponent) >= target, 0.0, 1.0),
        _bisect(within_epoch_limit, 1.0, 0.0),
    )


def _normaliser(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect(predicate: Callable[[float], bool], start: float, end: float) -> float:
    """Return the farthest point from ``start`` towards ``end`` satisfying a monotone predicate, or else ``start``."""
    if predicate(end):
        return end
    for _ in range(BISECTION_STEPS):
        middle = (start + end) / 2
        start, end = (middle, end) if predicate(middle) else (start, middle)
    return start


def _block_sort_key(
    source: Column, epoch: Column, block: Column, settings: MixSettings
) -> Column:
    """Return the hash that orders a source's blocks within an epoch."""
    return F.xxhash64(F.lit(settings.seed), source, epoch, block)


def _epoch_progress(epoch: Column, sort_key: Column) -> Column:
    """Return the fractional number of epochs a source has completed on reaching the block with ``sort_key``."""
    return epoch + sort_key / 2.0**64 + 0.5


def _precedes_cutoff(cutoff: Column, sort_key: Column, doc_hash: Column) -> Column:
    return (sort_key < cutoff["stop_turn"]) | (
        (sort_key == cutoff["stop_turn"]) & (doc_hash < cutoff["stop_draw"])
    )


def _with_cutoffs(
    budgets_df: DataFrame, lengths_df: DataFrame, settings: MixSettings, temp_dir: str
) -> DataFrame:
    """Add each source's ``whole_epochs``, its cutoff in the next epoch and the budget remaining there (``left``)."""
    budgets_df = budgets_df.withColumn("whole_epochs", F.expr("int(budget div tokens)"))
    blocked_df = lengths_df.withColumn("block", F.pmod("draw", F.lit(settings.blocks)))

    def find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
        """Return each source's first row whose running total exceeds ``left``, and the budget remaining before it."""
        cumulative_df = df.withColumn(
            "spent", F.sum("own").over(Window.partitionBy("key").orderBy(order_col))
        )
        tokens_before = F.col("spent") - F.col("own")
        cutoff_df = cumulative_df.where(
            (tokens_before <= F.col("left")) & (F.col("left") < F.col("spent"))
        )
        return cutoff_df.withColumn("left", F.col("left") - tokens_before).drop(
            "source", "own", "spent"
        )

    block_totals_df = blocked_df.groupBy("source", "block").agg(
        F.sum("tokens").alias("own")
    )
    block_order_df = block_totals_df.join(
        budgets_df, F.col("source").eqNullSafe(F.col("key"))
    ).withColumns(
        {
            "stop_turn": _block_sort_key(
                F.col("source"), F.col("whole_epochs"), F.col("block"), settings
            ),
            "left": F.col("budget") % F.col("tokens"),
        }
    )
    cutoff_blocks_df = materialise(
        find_first_over_budget(block_order_df, "stop_turn").withColumnRenamed(
            "block", "last_block"
        ),
        temp_dir,
    )
    in_cutoff_block = F.col("source").eqNullSafe(F.col("key")) & (
        F.col("block") == F.col("last_block")
    )
    block_docs_df = blocked_df.withColumnRenamed("tokens", "length").join(
        cutoff_blocks_df, in_cutoff_block
    )
    doc_totals_df = block_docs_df.groupBy(
        *cutoff_blocks_df.columns, F.col("draw").alias("stop_draw")
    ).agg(F.sum("length").alias("own"))
    return find_first_over_budget(doc_totals_df, "stop_draw").drop("last_block")


def _with_fillers(
    cutoffs_df: DataFrame, lengths_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``fillers`` (hashes of the documents selected at or after the cutoff) and ``delivered`` (total tokens).

    Only the first few documents of each length can be fillers, so the number of candidates collected per source
    depends on the length of its cutoff document rather than on its document count.
    """
    cutoff, remaining = F.col("stop"), F.col("left")
    sort_key = _block_sort_key(
        F.col("source"),
        cutoff["whole_epochs"],
        F.pmod("draw", F.lit(settings.blocks)),
        settings,
    )
    eligible_df = join_lookup(
        lengths_df,
        F.col("source"),
        cutoffs_df,
        "stop",
        salt=F.col("draw"),
        counts=cutoffs_df,
    ).withColumn("turn", sort_key)
    eligible_df = eligible_df.where(
        ~_precedes_cutoff(cutoff, F.col("turn"), F.col("draw"))
        & (F.col("tokens") < 2 * cutoff["left"])
    )
    candidates_df = eligible_df.groupBy("source", "turn", "draw", "stop.left").agg(
        F.sum("tokens").alias("own")
    )
    for partition_cols in (["turn"], [F.pmod("turn", F.lit(FILLER_SALT_BUCKETS))], []):
        rank = F.row_number().over(
            Window.partitionBy("source", "own", *partition_cols).orderBy("turn", "draw")
        )
        candidates_df = candidates_df.withColumn("place", rank).where(
            (2 * F.col("place") - 1) * F.col("own") < 2 * remaining
        )

    def add_if_closer_to_budget(acc: Column, candidate: Column) -> Column:
        updated = acc.withField("left", acc["left"] - candidate["own"])
        updated = updated.withField(
            "draws", F.array_append(acc["draws"], candidate["draw"])
        )
        return F.when(candidate["own"] < 2 * acc["left"], updated).otherwise(acc)

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("turn", "draw", "own"))
    ).alias("units")
    grouped_df = candidates_df.groupBy("source").agg(sorted_candidates)
    initial = F.struct(remaining, F.array().cast("array<long>").alias("draws"))
    joined_df = cutoffs_df.join(
        grouped_df, F.col("key").eqNullSafe(F.col("source")), "left"
    )
    filled_df = joined_df.select(
        *cutoffs_df.columns,
        F.coalesce(
            F.aggregate("units", initial, add_if_closer_to_budget), initial
        ).alias("filled"),
    )
    output_cols = {
        "fillers": F.col("filled.draws"),
        "delivered": F.col("budget") - F.col("filled.left"),
    }
    return filled_df.withColumns(output_cols).drop("filled", "left")
