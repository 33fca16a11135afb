"""Small test corpora. All texts are synthetic."""

import random

import duckdb

from fitmill.execution import create_small_dataframe
from tests.helpers import records

DOCUMENT_FIELDS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "doc",
        "id",
        "key",
        "count",
        "words",
        "lines",
        "fingerprint",
        "seat",
        "place",
        "range",
        "position",
        "votes",
    ),
    *(
        "_both",
        "_site",
        "_lines",
        "_KEPT",
        "_range",
        "_position",
        "_draw",
        "_plan",
        "_their_key",
        "_own_lane",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a a a a",
    "Ünï\xa0cödé 漢字 🙂 x\x00y",
    "same\nsame\n\n\nsame\r\n same",
]


def random_text(seed, num_words, words_per_line=12):
    """Generate ``num_words`` random words with almost no repeated word trigrams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or ""))
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_FIELDS).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row[name] for name in columns or row) for row in records(df))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def sql_rows(sql, **dataframes):
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table().to_pylist()


def write_dataframes(folder, **dataframes):
    """Write DataFrames as Parquet tables in a folder."""
    for name, df in dataframes.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
