"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe
from fitmill.llm import queries, secret_network, secrets
from fitmill.llm.secret_network import sigmoid
from tests.helpers import collect_by_key, records, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

FINDING_FIELDS = "before string, candidate string, after string, is_secret boolean"
FAKE_SECRET_KEY = "q7Rk2LmZ9xWv4TbN8cYp3HsD6fJg"


def make_findings(seed, count):
    """Yield labelled findings: random keys are secrets, dates are not, and short codes depend on the preceding text."""
    rng = random.Random(seed)
    for i in range(count):
        before = random_text(rng.random(), 5) + " "
        after = " " + random_text(rng.random(), 5)
        code = random_text(rng.random(), 1)
        yield [
            (
                before,
                "".join(
                    rng.choices(
                        string.ascii_letters + string.digits, k=rng.randint(20, 70)
                    )
                ),
                after,
                True,
            ),
            (
                before,
                "-".join(str(rng.randint(10, 9999)) for _ in range(rng.randint(3, 16))),
                after,
                False,
            ),
            (before + "login with ", f"{code}{rng.randint(10**4, 10**6)}", after, True),
            (before + "order ", f"{code}{rng.randint(10**4, 10**6)}", after, False),
        ][i % 4]


@pytest.fixture(scope="module")
def findings(spark):
    edge_cases = [
        (None, FAKE_SECRET_KEY, None, True),
        ("", None, "", True),
        ("", "unlabelled1", "", None),
        ("", "", "", False),
    ]
    return create_small_dataframe(
        spark, [*make_findings(0, 2400), *edge_cases, *edge_cases], FINDING_FIELDS
    )


@pytest.fixture(scope="module")
def scanner(findings):
    return secrets.fit_scanner(findings, secrets.ScannerSettings(steps=250))


def reference_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_includes_every_regex_match_in_corpus(spark, small_tables, findings):
    report = collect_by_key(
        queries.secret_report(
            queries.read_table(spark, small_tables, "documents"), findings
        ),
        "doc_id",
    )
    for doc in read_input_rows(small_tables, "documents"):
        row, spans = report[doc["doc_id"]], [
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("model")
        ] == spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in secrets.PATTERNS
        )
    assert any(row["n_assign"] for row in report.values())


def test_recall_precision_and_calibration_on_holdout_set(scanner):
    holdout = list(make_findings(1, 1200))
    probabilities = scanner.probabilities([row[:3] for row in holdout])
    labels = np.array([row[3] for row in holdout])
    predictions = np.array(
        [
            scanner.accepts(row[1], probability)
            for row, probability in zip(holdout, probabilities)
        ]
    )
    assert predictions[labels].mean() >= 0.95 and predictions[~labels].mean() <= 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_edge_case_rows_and_model_detected_spans(spark, scanner):
    regex_cases = f"🙂 API_KEY': '{'0a' * 12}' token=short toKen=abcdef toKen=abcdef AKIA{'B' * 15} AKIA{'B' * 16}"
    texts = [
        *EDGE_CASE_TEXTS,
        regex_cases,
        regex_cases,
        f"{random_text(1, 100_000)} {FAKE_SECRET_KEY} ends it",
    ]
    texts += [f"see {'12-' * 9000}{FAKE_SECRET_KEY}{FAKE_SECRET_KEY} now"]
    texts += [
        "so then login with kamilo73519 today",
        "so then we got order kamilo73519 today",
    ]
    rows = records(
        secrets.scan_secrets(
            with_clashing_columns(make_documents_df(spark, enumerate(texts))), scanner
        ).orderBy("doc_id")
    )
    assert_clashing_columns_kept(rows)
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]
    for text, doc_spans in zip(texts, spans, strict=True):
        assert [span for span in doc_spans if span[0] != "model"] == reference_spans(
            text or ""
        )
    model_matches = [
        [text[start:end] for _, start, end in doc_spans]
        for text, doc_spans in zip(texts[-4:], spans[-4:])
    ]
    assert model_matches == [
        [FAKE_SECRET_KEY],
        ["12-" * 9000 + FAKE_SECRET_KEY * 2],
        ["kamilo73519"],
        [],
    ]
    assert secrets.scan_secrets(make_documents_df(spark, []), scanner).count() == 0


def test_candidates_are_listed_for_labelling(spark):
    docs_df = make_documents_df(
        spark,
        [(1, f"Wonderful weather. Use {FAKE_SECRET_KEY}. Or camelCased"), (2, None)],
    )
    candidates = collect_sorted_tuples(
        secrets.list_candidates(docs_df), "doc_id", "candidate", "after"
    )
    assert candidates == [
        (1, "camelCased", ""),
        (1, FAKE_SECRET_KEY, ". Or camelCased"),
    ]


def test_training_requires_both_classes(findings):
    with pytest.raises(ValueError, match="too few"):
        secrets.fit_scanner(findings.where("is_secret"))


def test_sample_distinct_matches_full_sort(spark):
    df = spark.range(6000).selectExpr("id % 3000 AS value")
    sorted_rows = df.distinct().orderBy(F.xxhash64(F.lit(7), "value")).collect()
    for count in (1, 200, 5000):
        assert secrets.sample_distinct(df, count, seed=7) == sorted_rows[:count]
    assert secrets.sample_distinct(df.limit(0), 10, seed=7) == []


def test_logits_match_unvectorised_reference(scanner):
    tensors = scanner.tensors
    examples = [
        ("use é", FAKE_SECRET_KEY, " now"),
        ("x" * 40, "12-" * 20 + FAKE_SECRET_KEY, ""),
    ]

    def compute_window_logit(before, window, after):
        padded = (
            before[-24:].rjust(26, "\0")
            + window.ljust(48, "\0")
            + after[:24].ljust(26, "\0")
        )
        embedded = np.array(
            [tensors["embedding"][min(ord(char), 128)] for char in padded]
        )
        features = [
            (
                embedded[pos : pos + 5].T.ravel() @ tensors["conv"]
                + tensors["conv_bias"]
            ).clip(0)
            for pos in range(96)
        ]
        pooled = [
            np.max(features[:24], 0),
            np.max(features[24:72], 0),
            np.max(features[72:], 0),
            np.mean(features[24:72], 0),
        ]
        hidden = (
            np.concatenate(pooled) @ tensors["hidden"] + tensors["hidden_bias"]
        ).clip(0)
        return (hidden @ tensors["out"] + tensors["out_bias"])[0]

    expected = [
        max(
            compute_window_logit(before, window, after)
            for window in (candidate[:48], candidate[-48:])
        )
        for before, candidate, after in examples
    ]
    assert secret_network.compute_logits(tensors, examples) == pytest.approx(
        expected, abs=1e-3
    )


def test_plain_word_is_candidate_in_password_context(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                "pwd=correcthorsebattery and postgres://admin:hunter2@db/x, not justlongwords",
            )
        ],
    )
    assert collect_sorted_tuples(secrets.list_candidates(docs_df), "candidate") == [
        ("correcthorsebattery",),
        ("hunter2",),
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tensors = {
        name: tensor.astype(float)
        for name, tensor in secret_network.init_network(rng).items()
    }
    char_ids = rng.integers(
        secret_network.VOCABULARY_SIZE,
        size=(3, secret_network.REGIONS[-1].stop + secret_network.KERNEL_SIZE - 1),
    )
    logits, backward = secret_network.forward(tensors, char_ids)
    for name, gradient in backward(np.ones(3)).items():
        direction = rng.normal(size=gradient.shape)
        perturbed_logits = secret_network.forward(
            tensors | {name: tensors[name] + 1e-8 * direction}, char_ids
        )[0]
        assert (perturbed_logits - logits).sum() / 1e-8 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < sigmoid(logits / 3 - 1)
    assert secrets.fit_platt_scaling(logits, labels) == pytest.approx(
        (1 / 3, -1), abs=0.06
    )


def test_threshold_meets_target_recall_at_confidence_level():
    rng = np.random.default_rng(0)
    # With uniform scores, a threshold's true recall is one minus the threshold.
    coverage = np.mean(
        [
            1 - secrets.compute_recall_threshold(rng.random(400), 0.9, 0.95) >= 0.9
            for _ in range(2000)
        ]
    )
    assert 0.94 <= coverage <= 0.98
    assert secrets.compute_recall_threshold(np.array([0.7, 0.4]), 0.9, 0.95) == 0.4
