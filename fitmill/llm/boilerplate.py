"""Remove lines repeated across many pages of a host, using only built-in Spark functions.

Text is split on line feeds, and trimmed lines are compared by 64-bit hash within each host. Only the
hashes are shuffled for counting. A host's boilerplate is small by construction: it has fewer than
(average distinct lines per page) / ``ratio`` lines, regardless of the host's page count.

By default each row counts as a page, including duplicate rows, and a line counts once per page. Pages
with a null host are grouped as one host. Blank lines and null texts are preserved, and texts of any length
are processed in full. Empty input returns an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column
from fitmill.llm.columns import (
    bisect_right,
    unique_column_name,
    sanitize_text,
    with_column_evaluated_once,
)
from fitmill.llm.lookups import join_lookup
from fitmill.storage import materialise

BOILERPLATE_RATIO = 0.01
# On a small host every line exceeds the ratio, so a line must also appear on at least this many pages.
MIN_PAGES = 3


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    key_col: str = "doc_id",
    text_col: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count: bool = True,
) -> DataFrame:
    """Remove lines that appear on strictly more than ``ratio`` of their host's pages, and on at least ``min_pages``.

    Adds ``n_lines`` (before removal) and ``n_dropped_lines``. Texts are not shuffled if the boilerplate of all
    hosts is small enough to broadcast. Otherwise they are shuffled once, with large hosts salted by ``key_col``.

    If ``copies_count`` is false, identical texts within a host count as one page, so a heavily duplicated
    text is not mistaken for boilerplate.
    """
    if not 0 < ratio < 1:
        raise ValueError("the boilerplate ratio must lie between 0 and 1")
    host = as_column(host)
    page_hash = F.xxhash64(sanitize_text(text_col))
    hashes = F.array_distinct(
        F.array_compact(F.transform(_lines(text_col), _hash_line))
    )
    hashed = pages.select(
        host.alias("host"), page_hash.alias("page"), hashes.alias("hashes")
    )
    page_count = F.count("*")
    if not copies_count:
        hashed = hashed.distinct()
        page_count = F.count_distinct(page_hash)
    totals = materialise(
        pages.groupBy(host.alias("key")).agg(
            F.count("*").alias("count"), page_count.alias("pages")
        )
    )
    frequent = _compute_line_frequencies(hashed, totals, min_pages).where(
        F.col("share") > ratio
    )
    by_host = materialise(
        frequent.groupBy("host")
        .agg(F.sort_array(F.collect_list("line_hash")))
        .toDF("key", "hashes")
    )

    lookup_col, lines_col, hashes_col, content_col = (
        unique_column_name(pages, name) for name in ("site", "lines", "own", "kept")
    )

    def is_content(_: Column, index: Column) -> Column:
        boilerplate = F.col(lookup_col)["hashes"]
        line_hash = F.get(hashes_col, index)
        return ~(
            F.get(boilerplate, bisect_right(boilerplate, line_hash) - 1) == line_hash
        ).eqNullSafe(True)

    df = join_lookup(
        pages, host, by_host, lookup_col, salt=F.col(key_col), counts=totals
    )
    df = with_column_evaluated_once(df, lines_col, _lines(text_col))
    df = with_column_evaluated_once(df, hashes_col, F.transform(lines_col, _hash_line))
    df = with_column_evaluated_once(df, content_col, F.filter(lines_col, is_content))
    n_dropped = F.size(lines_col) - F.size(content_col)
    output_cols = {
        text_col: F.when(n_dropped == 0, F.col(text_col)).otherwise(
            F.array_join(content_col, "\n")
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped_lines": n_dropped.cast("long"),
    }
    return df.withColumns(output_cols).drop(
        lookup_col, lines_col, hashes_col, content_col
    )


def _compute_line_frequencies(
    hashed: DataFrame, totals: DataFrame, min_pages: int
) -> DataFrame:
    """Compute the fraction of a host's pages containing each line, for lines on at least ``min_pages`` pages."""
    # With a plain explode, Catalyst would compute the hashes a second time to filter out empty arrays.
    exploded = hashed.select(
        "host", F.explode_outer("hashes").alias("line_hash")
    ).dropna(subset="line_hash")
    line_counts = (
        exploded.groupBy("host", "line_hash").count().where(F.col("count") >= min_pages)
    )
    joined = join_lookup(
        line_counts,
        F.col("host"),
        totals,
        "total",
        salt=F.col("line_hash"),
        counts=totals,
    )
    return joined.select(
        "host", "line_hash", (F.col("count") / F.col("total.pages")).alias("share")
    )


def _lines(text_col: str) -> Column:
    return F.split(sanitize_text(text_col), "\n")


def _hash_line(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))
