"""Exact-size random splits and samples that do not depend on row order or partitioning.

Each row gets a sort key (``ticket``) from a seeded hash of its unique key, and the ``k`` lowest are
selected (bottom-k sampling). Only the ``k``-th sort key has to be found; selection is then a filter
on that threshold, so the rows are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.defaults import SEED
from fitmill.execution import collect_at_most
from fitmill.functions.draws import seeded_hash

MAX_STRATA = 1000
BITS_PER_PASS = 8
# The threshold search switches to a sort once at most this many candidates remain per stratum.
MAX_SORT_ROWS = 200_000
_DEFAULT_STRATUM = 0


class StratifiedSampler:
    """Hash-based bottom-k sampler that samples each value of ``stratum`` separately.

    The ``k``-th sort key is found by radix selection: count rows per hash prefix, then narrow to the
    prefix that contains it. Each pass reads only the keys; one is enough for 50 million rows, three
    for 10^12. The histogram is collected to the driver, so sampling fails if the number of strata
    far exceeds ``max_strata``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        seed: int,
        salt: str,
        stratum_col: str | None = None,
        max_strata: int = MAX_STRATA,
    ):
        self._most_strata = max_strata
        self._stratum = F.col(stratum_col) if stratum_col else F.lit(_DEFAULT_STRATUM)
        self._ticket = F.struct(
            seeded_hash(key, seed, salt).alias("drawn"), F.col(key).alias("key")
        )
        self._tickets = df.select(
            self._stratum.alias("stratum"), self._ticket.alias("ticket")
        )
        self._histogram = _count_by_prefix(
            self._tickets, BITS_PER_PASS, self._most_strata
        )
        self.counts = {
            stratum: sum(prefix_counts.values())
            for stratum, prefix_counts in self._histogram.items()
        }
        self.size = sum(self.counts.values())
        if None in self.counts:
            raise ValueError(
                f"cannot stratify by {stratum_col}: {self.counts[None]} rows have no value"
            )

    def choose(self, size: int) -> Column:
        """Return a predicate that selects exactly ``size`` random rows, preserving stratum proportions."""
        return self.choose_each(allocate_proportionally(self.counts, size))

    def choose_each(self, quotas: Mapping) -> Column:
        """Return a predicate that selects exactly ``quotas[s]`` random rows from each stratum ``s``."""
        target_ranks = {stratum: quota for stratum, quota in quotas.items() if quota}
        if not target_ranks:
            return F.lit(False)
        if target_ranks == self.counts:
            return F.lit(True)
        histogram, bits = self._histogram, BITS_PER_PASS
        while True:
            prefixes = {}
            for stratum in target_ranks:
                prefixes[stratum], target_ranks[stratum] = _find_prefix_for_rank(
                    histogram[stratum], target_ranks[stratum]
                )
            candidates = self._tickets.where(
                _hash_prefix(bits) == _lookup_by_stratum(F.col("stratum"), prefixes)
            )
            if bits == 64 or all(
                histogram[stratum][prefix] <= MAX_SORT_ROWS
                for stratum, prefix in prefixes.items()
            ):
                break
            bits += BITS_PER_PASS
            histogram = _count_by_prefix(candidates, bits, self._most_strata)

        rank = F.row_number().over(
            Window.partitionBy("stratum", _hash_prefix(bits)).orderBy("ticket")
        )
        threshold_rows = candidates.withColumn("place", rank).where(
            F.col("place") == _lookup_by_stratum(F.col("stratum"), target_ranks)
        )
        sort_key_type = self._tickets.schema["ticket"].dataType
        thresholds = {
            row.stratum: F.struct(*map(F.lit, row.ticket)).cast(sort_key_type)
            for row in threshold_rows.collect()
        }
        return F.coalesce(
            self._ticket <= _lookup_by_stratum(self._stratum, thresholds), F.lit(False)
        )


def compute_sample_size(count: int, fraction: float) -> int:
    """Return ``count * fraction`` rounded up, using exact arithmetic to avoid floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies within 0 and 1, not {fraction}")
    return math.ceil(count * Fraction(str(fraction)))


def allocate_proportionally(counts: Mapping, size: int) -> dict:
    """Allocate ``size`` across strata in proportion to their counts, using the largest remainder method.

    Ties favour the higher stratum, so a count of positives is rounded half up.
    """
    total = sum(counts.values())
    if size >= total:
        return dict(counts)
    quotas = {stratum: count * size // total for stratum, count in counts.items()}
    by_remainder = sorted(
        counts,
        key=lambda stratum: (counts[stratum] * size % total, stratum),
        reverse=True,
    )
    for stratum in by_remainder[: size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def count_by_stratum(
    df: DataFrame, stratum_col: str, max_strata: int = MAX_STRATA
) -> dict:
    """Return the row count for each value of a low-cardinality column."""
    return dict(
        collect_at_most(
            df.groupBy(stratum_col).count(), max_strata, f"values of {stratum_col}"
        )
    )


def random_split(
    df: DataFrame, key: str, fraction: float, seed: int = SEED, held_out: str = "test"
) -> DataFrame:
    """Add a ``split`` column: ``held_out`` for ``fraction`` of the rows, rounded up, and 'train' for the rest."""
    return _assign_split(
        df, StratifiedSampler(df, key, seed, "split"), fraction, held_out
    )


def stratified_split(
    df: DataFrame,
    key: str,
    stratum_col: str,
    fraction: float,
    seed: int = SEED,
    max_strata: int = MAX_STRATA,
) -> DataFrame:
    """Add a stratified ``split`` column: 'valid' for ``fraction`` of the rows, rounded up, and 'train' for the rest."""
    return _assign_split(
        df,
        StratifiedSampler(df, key, seed, "split", stratum_col, max_strata),
        fraction,
        "valid",
    )


def random_sample(
    df: DataFrame,
    key: str,
    size: int,
    seed: int = SEED,
    stratum_col: str | None = None,
    max_strata: int = MAX_STRATA,
) -> DataFrame:
    """Sample ``size`` rows without replacement (all if there are fewer), optionally stratified by ``stratum_col``."""
    return df.where(
        StratifiedSampler(df, key, seed, "sample", stratum_col, max_strata).choose(size)
    )


def stratified_subsample(
    df: DataFrame,
    key: str,
    stratum_col: str,
    size: int,
    valid_fraction: float,
    seed: int = SEED,
    max_strata: int = MAX_STRATA,
) -> DataFrame:
    """Add a ``split`` column for a quick experiment on a subset of the rows.

    A stratified sample of ``size`` rows, capped at half the dataset, is split into 'train' and 'valid'.
    Half as many rows are sampled from the remainder, unstratified, as 'test'. The rest are 'unused'.
    """
    sampler = StratifiedSampler(df, key, seed, "sample", stratum_col, max_strata)
    size = min(size, sampler.size // 2)
    quotas = allocate_proportionally(sampler.counts, size)
    in_sample = sampler.choose_each(quotas)
    # Reusing the sampler with lower quotas makes the validation rows a subset of the sample.
    in_validation = sampler.choose_each(
        allocate_proportionally(quotas, compute_sample_size(size, valid_fraction))
    )
    in_test = StratifiedSampler(df.where(~in_sample), key, seed, "test").choose(
        size // 2
    )
    split = (
        F.when(in_validation, "valid")
        .when(in_sample, "train")
        .when(in_test, "test")
        .otherwise("unused")
    )
    return df.withColumn("split", split)


def with_split_copy(df: DataFrame, source_split: str, target_split: str) -> DataFrame:
    """Duplicate the rows of ``source_split`` as ``target_split``, so one holdout set can be used for both."""
    splits = F.when(
        F.col("split") == source_split, F.lit([source_split, target_split])
    ).otherwise(F.array("split"))
    return df.withColumn("split", F.explode(splits))


def _assign_split(
    df: DataFrame, sampler: StratifiedSampler, fraction: float, held_out: str
) -> DataFrame:
    in_holdout = sampler.choose(compute_sample_size(sampler.size, fraction))
    return df.withColumn("split", F.when(in_holdout, held_out).otherwise("train"))


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("ticket.drawn", 64 - bits)


def _count_by_prefix(
    df: DataFrame, bits: int, max_strata: int
) -> dict[object, dict[int, int]]:
    histogram = defaultdict(dict)
    prefix_counts = df.groupBy("stratum", _hash_prefix(bits)).count()
    for stratum, prefix, count in collect_at_most(
        prefix_counts, max_strata << BITS_PER_PASS, "ticket ranges in the strata"
    ):
        histogram[stratum][prefix] = count
    return histogram


def _find_prefix_for_rank(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the hash prefix that contains the one-based ``rank``, and the rank within that prefix."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, rank
        rank -= counts[prefix]
    raise ValueError("a stratum has fewer rows than its quota")


def _lookup_by_stratum(stratum: Column, mapping: Mapping) -> Column:
    return F.map_from_arrays(
        F.lit(list(mapping)), F.array(*map(F.lit, mapping.values()))
    )[stratum]
