import re
from collections import Counter

from fitmill.execution import create_small_dataframe
from fitmill.llm import quality, queries
from fitmill.llm.quality import BASE_POLICY, CURRENT_POLICY, Policy, rule_bitmask
from tests.helpers import collect_by_key, records, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_dataframes,
    assert_clashing_columns_kept,
    make_documents_df,
    sort_rows,
    physical_plan,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXT = random_text(0, 120)
# Synthetic texts, keyed by the quality rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": "buy this now " * 40,
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 8,
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "letterless_words": CLEAN_TEXT
    + "".join(f" {number}" for number in range(1000, 1040)),
    "capitals": CLEAN_TEXT.upper(),
    "broken_characters": CLEAN_TEXT.replace("a", "a�"),
    "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n - "),
    "trailing_off_lines": CLEAN_TEXT.replace("\n", "... \n"),
    "exclamations": CLEAN_TEXT.replace(" ", "! "),
}


def reference_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_and_verdicts_match_labels(spark, small_tables):
    verdicts = collect_by_key(queries.quality_verdicts(spark, small_tables), "doc_id")
    for doc in read_input_rows(small_tables, "documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_metrics(doc["doc_id"], doc["text"])
    for label in read_input_rows(small_tables, "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])


def test_edge_case_rows(spark, tmp_path):
    half_repeated = f"{random_text(3, 15)} {random_text(4, 30)} {random_text(3, 15)}"
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, half_repeated, random_text(5, 150_000), "x " * 100_000]
        ),
        (None, CLEAN_TEXT),
        (None, CLEAN_TEXT),
    ]
    tables = write_dataframes(
        tmp_path, documents=with_clashing_columns(make_documents_df(spark, rows))
    )
    result_df = queries.quality_verdicts(spark, tables)
    assert collect_sorted_tuples(result_df, *BASE_COLUMNS) == sort_rows(
        reference_metrics(*row) for row in rows
    )
    assert (
        quality.compute_ablations(
            quality.compute_quality_metrics(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    )
    assert collect_sorted_tuples(metrics_df, "doc_id", "failed_bits") == list(
        enumerate([*(rule_bitmask([rule]) for rule in quality.RULES), 0])
    )


def test_filter_has_no_shuffle_or_python_udf_and_computes_metrics_once(
    spark, small_tables
):
    plan = physical_plan(
        quality.filter_by_policy(queries.read_table(spark, small_tables, "documents"))
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("sort_array") == 1
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            (2, LOW_QUALITY_TEXTS["symbols"]),
            (3, None),
        ],
    )
    filtered_rows = records(quality.filter_by_policy(with_clashing_columns(docs_df)))
    assert Counter(row["doc_id"] for row in filtered_rows) == {1: 2, None: 1}
    assert_clashing_columns_kept(filtered_rows)


def test_ablations_and_policy_changes_require_only_precomputed_metrics(spark):
    short_bit, symbols_bit, lines_bit, length_bit = (
        rule_bitmask([rule])
        for rule in ("too_short", "symbols", "repeated_lines", "word_length")
    )
    rows = [
        (0, 100),
        (short_bit, 10),
        (short_bit | symbols_bit, 20),
        (symbols_bit, 300),
        (lines_bit, 400),
        (lines_bit | length_bit, 500),
    ]
    metrics_df = create_small_dataframe(spark, rows, "failed_bits long, n_words long")
    assert collect_sorted_tuples(quality.compute_ablations(metrics_df)) == [
        ("repeated_lines", 2, 1, 500, lines_bit | length_bit, lines_bit),
        ("symbols", 2, 1, 300, short_bit | symbols_bit, symbols_bit),
        ("too_short", 2, 1, 10, short_bit | symbols_bit, short_bit),
        ("word_length", 1, 1, 500, lines_bit | length_bit, lines_bit | length_bit),
    ]
    changes_df = quality.compare_policies(metrics_df, BASE_POLICY, CURRENT_POLICY)
    assert collect_sorted_tuples(changes_df) == [
        (False, False, 2, 30),
        (True, False, 2, 800),
        (True, True, 2, 500),
    ]
    strict_df = quality.apply_policy(
        metrics_df, Policy(3, fatal=(), warning=tuple(quality.RULES), tolerated=0)
    )
    assert collect_sorted_tuples(strict_df.where("kept")) == [(0, 100, True, 3)]


def test_corpus_ablations_are_consistent_with_verdicts(spark, small_tables):
    verdicts = records(queries.quality_verdicts(spark, small_tables))
    expected = []
    fatal_mask = rule_bitmask(CURRENT_POLICY.fatal)
    warning_mask = rule_bitmask(CURRENT_POLICY.warning)
    for rule in sorted(quality.RULES):
        failing = [
            (row["failed_bits"] ^ rule_bitmask([rule]), row)
            for row in verdicts
            if row["failed_bits"] & rule_bitmask([rule])
        ]
        passing = [
            row
            for other_bits, row in failing
            if not other_bits & fatal_mask
            and (other_bits & warning_mask).bit_count() <= 1
        ]
        recovered_word_counts = [row["n_words"] for row in passing if not row["kept"]]
        expected += [
            (rule, len(failing), len(recovered_word_counts), sum(recovered_word_counts))
        ] * bool(failing)
    assert [
        row[:4]
        for row in collect_sorted_tuples(queries.quality_ablations(spark, small_tables))
    ] == expected
