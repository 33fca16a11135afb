"""Language identification that combines a page's text, declared language and host.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

Text likelihoods come from hashed byte trigrams. The other two factors are estimated from the input
pages: each page contributes a soft vote (its text-only posterior), and votes are aggregated by declared
language, host, domain and domain suffix. Priors are smoothed hierarchically: host towards domain,
domain towards suffix, and suffix towards the whole corpus. Each level excludes the votes of the level
below it, so no vote is counted twice and no page contributes to its own prior.

Each row is treated as a page, so duplicate rows each contribute a vote. A null text, declared language or host
provides no evidence. A page missing all three is labelled ``und``, as is every page if the model has no languages.
Texts are never truncated. Ties are broken alphabetically by language. Empty input produces an empty result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.execution import collect_at_most
from fitmill.functions.numbers import as_column
from fitmill.llm.columns import (
    constant_array,
    map_values,
    sanitize_text,
    with_column_evaluated_once,
)
from fitmill.llm.lookups import join_lookup
from fitmill.storage import materialise

UNDETERMINED = "und"
RESULT_COLUMNS = (
    "language",
    "probability",
    "text_language",
    "declared_language",
    "host_language",
)
NGRAM_HASH_BITS = 16
NGRAM_BYTES = 3
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
NGRAM_HASH_MULTIPLIER = np.uint32(2654435769)
# Weight of the pooled distribution in each language's trigram distribution. Keeps unseen trigrams neutral.
POOLED_SHARE = 0.02
LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Matches the top-level domain, or the last two labels for country-code second-level domains such as co.uk.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$"


@dataclass(frozen=True)
class TextModel:
    """Byte trigram model. ``log_likelihoods`` has one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class FusionSettings:
    """``prior_pages`` is the pseudo-count given to a level's prior at the level below. ``declared_trust`` is the
    prior probability that a declared language is correct, and ``declared_pages`` is that prior's pseudo-count.
    """

    prior_pages: float = 10.0
    declared_trust: float = 0.9
    declared_pages: float = 20.0


def fit_text_model(
    labelled_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_languages: int = 256,
) -> TextModel:
    """Fit a trigram model on all labelled texts. The model has at most ``max_languages`` * 2^16 parameters."""
    train_df = labelled_df.select(
        extract_primary_subtag(label).alias("language"),
        sanitize_text(text).alias("text"),
    ).dropna()
    language_rows = collect_at_most(
        train_df.select("language").distinct(), max_languages, "languages"
    )
    languages = tuple(sorted(row.language for row in language_rows))

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2**NGRAM_HASH_BITS), np.int64)
        for batch in batches:
            for language, page_text in zip(
                batch["language"].to_pylist(), batch["text"]
            ):
                buckets, bucket_counts = _count_trigrams(page_text.as_py())
                counts[languages.index(language), buckets] += bucket_counts
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "times": counts.ravel()[nonzero_indices]}
        )

    totals = (
        train_df.mapInArrow(count_partition_trigrams, "cell long, times long")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**NGRAM_HASH_BITS))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled = (probs.sum(axis=0) + 2.0**-NGRAM_HASH_BITS) / (len(languages) + 1)
    return TextModel(
        languages,
        np.log((1 - POOLED_SHARE) * probs + POOLED_SHARE * pooled).T.astype(
            np.float32, "C"
        ),
    )


def identify_languages(
    pages_df: DataFrame,
    model: TextModel,
    keys: Sequence[str],
    text: Column | str = "text",
    declared: Column | str | None = None,
    host: Column | str | None = None,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return one row per page with its keys, predicted ``language`` and posterior ``probability``.

    ``text_language``, ``declared_language`` and ``host_language`` hold the language indicated by each factor
    alone. Texts are read once and never shuffled. Raises ``ValueError`` if a key conflicts with a result column name.
    """
    if conflicting_keys := [key for key in keys if key.lower() in RESULT_COLUMNS]:
        raise ValueError(
            f"the key {conflicting_keys[0]} has the name of a result column"
        )
    declared, host = (
        F.lit(None).cast("string") if col is None else as_column(col)
        for col in (declared, host)
    )
    languages = model.languages or (UNDETERMINED,)
    weights = pages_df.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def compute_log_likelihoods(page_text: str) -> np.ndarray | None:
        buckets, counts = _count_trigrams(page_text)
        # Trigrams overlap, so the unscaled product of their likelihoods would count every byte three times.
        return (
            counts @ weights.value[buckets] / NGRAM_BYTES
            if len(buckets) and weights.value.size
            else None
        )

    evidence_df = materialise(
        pages_df.select(
            F.struct(*keys).alias("page"),
            extract_primary_subtag(declared).alias("declared"),
            F.nullif(F.btrim(F.lower(host), F.lit(". ")), F.lit("")).alias("host"),
            map_values(
                sanitize_text(text), lambda: compute_log_likelihoods, "array<double>"
            ).alias("by_text"),
        )
    )
    zeros = F.array_repeat(F.lit(0.0), len(languages))
    votes_df = with_column_evaluated_once(
        evidence_df, "votes", F.coalesce(_softmax(F.col("by_text")), zeros)
    )
    vote_totals_df = materialise(
        _sum_votes(
            votes_df.withColumn("count", F.lit(1)), languages, "host", "declared"
        )
    )
    hosts_df = materialise(_host_priors(vote_totals_df, languages, settings))

    joined_df = join_lookup(
        votes_df, F.col("host"), hosts_df, "site", salt=F.col("page"), counts=hosts_df
    )
    leave_one_out_votes = F.zip_with(
        "site.votes", "votes", lambda total, page_vote: total - page_vote
    )
    host_votes = F.when(F.col("host").isNotNull(), leave_one_out_votes).otherwise(zeros)
    factors_df = with_column_evaluated_once(
        joined_df,
        "by_host",
        _dirichlet_smooth(host_votes, F.col("site.prior"), settings.prior_pages),
    )
    factors_df = with_column_evaluated_once(
        factors_df,
        "by_declaration",
        _declaration_likelihoods(vote_totals_df, languages, settings),
    )
    log_scores = _add_arrays(
        F.transform("by_host", lambda prior: F.log(prior)), F.coalesce("by_text", zeros)
    )
    posterior_df = with_column_evaluated_once(
        factors_df,
        "posterior",
        _softmax(_add_arrays(log_scores, F.coalesce("by_declaration", zeros))),
    )

    def get_top_language(scores: str) -> Column:
        return F.get(
            F.lit(list(languages)),
            F.array_position(scores, F.array_max(scores)).cast("int") - 1,
        )

    has_evidence = (
        F.col("by_text").isNotNull()
        | F.col("by_declaration").isNotNull()
        | F.col("host").isNotNull()
    )
    return posterior_df.select(
        "page.*",
        F.when(has_evidence, get_top_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(
            has_evidence & F.lit(bool(model.languages)),
            F.round(F.array_max("posterior"), 6),
        ).alias("probability"),
        get_top_language("by_text").alias("text_language"),
        F.col("declared").alias("declared_language"),
        F.when(F.col("host").isNotNull(), get_top_language("by_host")).alias(
            "host_language"
        ),
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,8};"
    return F.regexp_replace(sanitize_text(html), markup_pattern, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's language, falling back to a Content-Language ``meta`` element, then null."""
    patterns = (
        r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\s(?=[^<>]*?content-language)[^<>]*?\bcontent\s*=\s*["']?([\w-]+)""",
    )
    return F.coalesce(
        *(
            F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)
            for pattern in patterns
        )
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL, even one a strict parser would reject. Return an empty string if there is none."""
    return F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )


def extract_primary_subtag(tag: Column | str) -> Column:
    """Extract the lowercase primary subtag of a language tag (``de`` for ``de-AT``), or null if there is none."""
    return F.lower(F.regexp_substr(as_column(tag), F.lit("[A-Za-z]+")))


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigrams of the normalised text and return the distinct buckets with their counts."""
    words = text.lower().encode().translate(LETTER_TRANSLATION_TABLE).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.unique(
        trigrams * NGRAM_HASH_MULTIPLIER >> 32 - NGRAM_HASH_BITS, return_counts=True
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _normalise(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)
        return F.zip_with(
            array, F.array_repeat(total, F.size(array)), lambda x, divisor: x / divisor
        )

    return F.transform(F.array(values), divide_by_sum)[0]


def _softmax(scores: Column) -> Column:
    def shift_and_exp(array: Column) -> Column:
        return F.zip_with(
            array,
            F.array_repeat(F.array_max(array), F.size(array)),
            lambda x, x_max: F.exp(x - x_max),
        )

    return _normalise(F.transform(F.array(scores), shift_and_exp)[0])


def _dirichlet_smooth(votes: Column, prior: Column, pseudo_count: float) -> Column:
    """Return the posterior mean under a Dirichlet prior with a total weight of ``pseudo_count`` votes."""
    return _normalise(
        F.zip_with(
            votes,
            prior,
            lambda vote, prob: F.greatest(vote, F.lit(0.0)) + pseudo_count * prob,
        )
    )


def _sum_votes(
    df: DataFrame, languages: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    sums = (F.sum(F.col("votes")[i]) for i in range(len(languages)))
    return df.groupBy(*group_cols).agg(
        F.array(*sums).alias("votes"), F.sum("count").alias("count")
    )


def _host_priors(
    vote_totals_df: DataFrame, languages: Sequence[str], settings: FusionSettings
) -> DataFrame:
    """Return each host (``key``) with its page ``count``, ``votes`` and a ``prior`` estimated from all other hosts."""
    levels = {
        "suffix": F.regexp_extract("host", rf"(?:^|\.)({DOMAIN_SUFFIX_PATTERN})", 1),
        "domain": F.regexp_extract(
            "host", rf"(?:^|\.)((?:[^.]*\.)?{DOMAIN_SUFFIX_PATTERN})", 1
        ),
    }
    hosts_df = materialise(
        _sum_votes(vote_totals_df, languages, "host").withColumns(levels)
    )
    global_votes = [
        votes or 0.0 for votes in _sum_votes(hosts_df, languages).first().votes
    ]
    priors_df = hosts_df.withColumns(
        {
            "above": F.lit(global_votes),
            "prior": F.lit([1 / len(languages)] * len(languages)),
        }
    )

    def update_prior(df: DataFrame, votes: Column) -> DataFrame:
        sibling_votes = F.zip_with("above", votes, lambda parent, child: parent - child)
        prior = _dirichlet_smooth(sibling_votes, F.col("prior"), settings.prior_pages)
        return with_column_evaluated_once(df, "prior", prior).withColumn("above", votes)

    for level in levels:
        level_df = _sum_votes(hosts_df, languages, F.col(level).alias("key"))
        priors_df = join_lookup(
            priors_df,
            F.col(level),
            level_df,
            "level",
            salt=F.col("host"),
            counts=level_df,
        )
        priors_df = update_prior(priors_df, F.col("level.votes")).drop("level")
    return update_prior(priors_df, F.col("votes")).select(
        F.col("host").alias("key"), "count", "votes", "prior"
    )


def _declaration_likelihoods(
    vote_totals_df: DataFrame, languages: Sequence[str], settings: FusionSettings
) -> Column:
    """Return log P(declared | language) for each language, or null if the declared language is not in the model."""
    num_languages = len(languages)
    prior = np.where(
        np.eye(num_languages),
        settings.declared_trust,
        (1 - settings.declared_trust) / max(1, num_languages - 1),
    )
    votes = settings.declared_pages * prior
    for row in _sum_votes(
        vote_totals_df.where(F.col("declared").isin(*languages)), languages, "declared"
    ).collect():
        votes[languages.index(row.declared)] += row.votes
    log_likelihoods = F.array(
        *(constant_array(row, "double") for row in np.log(votes / votes.sum(axis=0)))
    )
    return F.get(
        log_likelihoods,
        F.array_position(F.lit(list(languages)), F.col("declared")).cast("int") - 1,
    )
