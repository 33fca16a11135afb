import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe
from fitmill.llm import language, queries
from tests.helpers import collect_by_key, records, read_input_rows
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_tuples,
    with_clashing_columns,
)

ENGLISH = "the weather is fine today and we will walk through the town with the children to the hotel"
GERMAN = (
    "das wetter ist heute schön und wir gehen mit den kindern durch die stadt zum hotel"
)
PAGE_FIELDS = "page_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        (None, "en"),
        ("no label", None),
    ]
    return language.fit_text_model(
        create_small_dataframe(spark, labelled_rows, "text string, lang string")
    )


def identify(spark, model, rows):
    pages_df = with_clashing_columns(create_small_dataframe(spark, rows, PAGE_FIELDS))
    return language.identify_languages(
        pages_df, model, ["page_id"], declared="declared", host="host"
    )


def test_accuracy_on_held_out_documents(spark, small_tables):
    docs_df = queries.read_table(spark, small_tables, "documents")
    fitted_model = language.fit_text_model(docs_df.where("doc_id % 3 = 0"))
    rows = records(
        language.identify_languages(
            docs_df.where("doc_id % 3 > 0"), fitted_model, ["doc_id", "lang"]
        )
    )
    assert sum(row["language"] == row["lang"] for row in rows) >= 0.97 * len(rows)


def test_assigns_language_to_every_page_and_document(spark, small_tables):
    actual = collect_by_key(queries.languages(spark, small_tables), "doc_id", "page_id")
    pages = read_input_rows(small_tables, "pages")
    assert len(actual) == len(pages) + len(read_input_rows(small_tables, "documents"))
    # The URL path holds the ground-truth language and is not used as a feature.
    correct = sum(
        actual[None, page["page_id"]]["language"] == re.search("/(..)/", page["url"])[1]
        for page in pages
    )
    assert correct >= 0.97 * len(pages)


def test_falls_back_to_metadata_when_text_is_inconclusive(either_spark, model):
    crawl = [
        *[(None, GERMAN, "de", "www.zeitung.example.de")] * 100,
        *[(None, ENGLISH, "en", "news.large.com")] * 300,
        *[(None, GERMAN, "de", "de.large.com")] * 30,
        *[(None, GERMAN, "de", "www.verlag.com")] * 30,
    ]
    cases = {
        "by host": ("", None, "DE.large.com.", "de"),
        "by domain": (None, None, "shop.verlag.com", "de"),
        "by suffix": ("12 34", None, "neu.de", "de"),
        "by corpus": ("", None, "new.org", "en"),
        "by declaration": ("hotel", "de-AT", None, "de"),
        "by another declaration": ("hotel", "EN", None, "en"),
        "text beats the rest": (ENGLISH * 10_000, "de", "www.zeitung.example.de", "en"),
        "unknown declaration": (GERMAN, "xx", None, "de"),
        "no evidence": (None, None, None, "und"),
    }
    result_df = identify(
        either_spark,
        model,
        crawl + [(page_id, *case[:3]) for page_id, case in enumerate(cases.values())],
    )
    rows = records(result_df)
    actual = {row["page_id"]: row for row in rows}
    assert len(rows) == len(crawl) + len(cases)
    assert {
        name: actual[page_id]["language"] for page_id, name in enumerate(cases)
    } == {n: c[3] for n, c in cases.items()}
    # Outside .de, 300 pages are English, 61 German and two ambiguous; within .de, 100 are German and one is English.
    german_prior = (62 + 5) / (363 + 10)
    assert actual[2]["probability"] == pytest.approx(
        (100 + 10 * german_prior) / (101 + 10), abs=1e-3
    )


def test_handles_ties_empty_input_and_empty_model(spark, model):
    assert collect_sorted_tuples(
        identify(spark, model, [(1, None, None, "alone")]), "language", "probability"
    ) == [("de", 0.5)]
    assert identify(spark, model, []).count() == 0
    empty_model = language.fit_text_model(make_documents_df(spark, []))
    result_df = identify(spark, empty_model, [(1, ENGLISH, "en", "a.com")])
    assert collect_sorted_tuples(result_df, "language", "probability") == [
        ("und", None)
    ]


def test_extracts_features_from_html_and_urls(spark):
    noisy_html = "<HTML class=a xml:lang='fr-CA'><style>p{}</style><p>Bon&nbsp;jour<!-- x --><script>a<b"
    pages = [
        (0, noisy_html, "https://u@A.example.fr:80/a b"),
        (
            1,
            '<html data-lang="x"><meta content="de, en" http-equiv="Content-Language">Tag',
            "//example.de?x",
        ),
        (2, "1 < 2", "no address"),
        (3, None, None),
    ]
    text = F.trim(F.regexp_replace(language.extract_visible_text("html"), " +", " "))
    pages_df = create_small_dataframe(spark, pages, "id int, html string, url string")
    assert collect_sorted_tuples(
        pages_df.select(
            "id",
            text,
            language.extract_declared_language("html"),
            language.extract_host("url"),
        )
    ) == [
        (0, "Bon jour", "fr-CA", "A.example.fr"),
        (1, "Tag", "de", "example.de"),
        (2, "1 < 2", None, ""),
        (3, "", None, None),
    ]


def test_posteriors_match_per_page_reference_implementation(spark, model):
    rng = random.Random(0)
    hosts = [None, "a.shop.de", "b.shop.de", "news.de", "a.shop.com", "blog.com"]
    texts = [None, "hotel", "wetter", "town", "die stadt", "we will", "and und"]
    rows = [
        (page_id, *map(rng.choice, (texts, [None, "de", "en", "fr"], hosts)))
        for page_id in range(80)
    ]

    def text_likelihoods(text):
        data = f" {text} ".encode() if text else b""
        buckets = [
            int.from_bytes(data[i : i + 3]) * 2654435769 % 2**32 >> 16
            for i in range(len(data) - 2)
        ]
        return np.exp(
            sum((model.log_likelihoods[bucket] for bucket in buckets), np.zeros(2)) / 3
        )

    def soft_counts(pages):
        return sum(
            (
                text_likelihoods(text) / text_likelihoods(text).sum()
                for _, text, _, _ in pages
                if text
            ),
            np.zeros(2),
        )

    tag_counts = np.array(
        [soft_counts(row for row in rows if row[2] == tag) for tag in ("de", "en")]
    ) + [[18, 2], [2, 18]]
    actual = collect_by_key(identify(spark, model, rows), "page_id")
    for page in rows:
        page_id, text, declared, host = page
        host_groups = [set(rows)]
        for num_labels in (1, 2, 3):
            suffix = (host or "").split(".")[-num_labels:]
            host_groups.append(
                {
                    row
                    for row in rows
                    if (row[3] or "").split(".")[-num_labels:] == suffix
                }
            )
        prior = np.full(2, 0.5)
        for parent_group, child_group in pairwise(host_groups + [{page}] * bool(host)):
            prior = soft_counts(parent_group - child_group) + 10 * prior
            prior /= prior.sum()
        posterior = (
            prior
            * text_likelihoods(text)
            * dict(zip(("de", "en"), tag_counts / tag_counts.sum(axis=0))).get(
                declared, 1
            )
        )
        expected = ("de", "en")[posterior.argmax()], pytest.approx(
            posterior.max() / posterior.sum(), abs=2e-6
        )
        has_evidence = text or host or declared in ("de", "en")
        assert (actual[page_id]["language"], actual[page_id]["probability"]) == (
            expected if has_evidence else ("und", None)
        )


def test_rejects_key_that_collides_with_output_column(spark, model):
    with pytest.raises(ValueError, match="the key Language"):
        language.identify_languages(
            create_small_dataframe(spark, [], "Language string, text string"),
            model,
            ["Language"],
        )
