"""Secret detection using regex patterns, with a trained network for credentials the patterns miss.

Pattern matches are always reported. In addition, a character-level network scores every *candidate* in context.
A candidate is a token that does not look like a word or appears where a password is expected. Logits are
calibrated to probabilities on held-out findings, and thresholds are chosen to meet a target recall.

Scanning requires no shuffle. Rows are processed independently, so duplicate rows produce duplicate results
and empty input produces an empty result. Null or empty text has no spans. Texts and candidates are scanned
in full regardless of length. Spans with the same start offset follow the order of ``SECRET_KINDS``.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitmill.arrays import Tensors
from fitmill.defaults import SEED
from fitmill.llm.columns import map_values, sanitize_text
from fitmill.llm.secret_network import (
    CONTEXT_SIZE,
    SecretCandidate,
    fit_network,
    compute_logits,
    sigmoid,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
SECRET_KINDS = (*PATTERNS, "model")
# A candidate is a token of characters common in keys and passwords that also contains
# a digit, a lowercase-to-uppercase transition, or at least 32 characters.
TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_.~!@#$%^&*-]{8,}+=*")
SECRET_LIKE_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]|\A.{32}")
# A plain word is also a candidate when used as a URL password or assigned to a password-like name.
PASSWORD_CONTEXT_PATTERN = re.compile(
    r"""://[^\s:/@]{1,64}+:([^\s/@]{6,}+)@|(?:pwd|PWD|pass|PASS)(?:phrase|PHRASE)?=["']?([^\s"';,()]{6,}+)"""
)
# Length cutoff between passwords and generated keys, which use separate thresholds.
KEY_LENGTH = 20
# Oversample by this many rows so that small samples are unlikely to fall short.
SAMPLE_MARGIN = 100
CANDIDATE_CONTEXTS_SCHEMA = (
    "array<struct<before: string, candidate: string, after: string>>"
)
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"


@dataclass(frozen=True)
class ScannerSettings:
    """Scanner training settings. ``fit_findings`` caps the number of labelled findings collected to the driver.

    Each threshold starts at 0.5 and is lowered until ``recall`` is met with ``confidence`` on the held-out secrets.
    """

    recall: float = 0.95
    confidence: float = 0.95
    fit_findings: int = 20_000
    held_out: float = 0.3
    steps: int = 600
    rate: float = 0.01
    seed: int = SEED


@dataclass(frozen=True)
class Scanner:
    """Network weights, calibration slope and intercept, and decision thresholds for short and long candidates."""

    tensors: Tensors
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    def probabilities(self, candidates: Sequence[SecretCandidate]) -> np.ndarray:
        return sigmoid(
            np.polyval(self.calibration, compute_logits(self.tensors, candidates))
        )

    def accepts(self, candidate: str, probability: float) -> bool:
        return probability >= self.thresholds[len(candidate) >= KEY_LENGTH]


def list_candidates(
    docs_df: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per candidate (key, ``before``, ``candidate``, ``after``) to label for ``fit_scanner``."""

    def extract_candidates(content: str) -> list[SecretCandidate]:
        return [
            _extract_candidate_context(content, *span)
            for span in _find_candidate_spans(content)
        ]

    return docs_df.select(
        key,
        F.inline(
            map_values(
                sanitize_text(text),
                lambda: extract_candidates,
                CANDIDATE_CONTEXTS_SCHEMA,
            )
        ),
    )


def fit_scanner(
    findings_df: DataFrame, settings: ScannerSettings = ScannerSettings()
) -> Scanner:
    """Train and calibrate a scanner on labelled findings: ``before``, ``candidate``, ``after`` and ``is_secret``.

    Findings are deduplicated, and those with a null candidate or label are dropped. The train/holdout split is
    grouped by candidate, and both splits must contain secrets and non-secrets.
    """
    text_cols = [
        sanitize_text(name).alias(name) for name in ("before", "candidate", "after")
    ]
    valid_df = findings_df.dropna(subset=["candidate", "is_secret"]).select(
        *text_cols, F.col("is_secret").cast("boolean")
    )
    splits: dict[bool, list] = {False: [], True: []}
    for finding in sample_distinct(valid_df, settings.fit_findings, settings.seed):
        splits[
            zlib.crc32(finding.candidate.encode()) < settings.held_out * 2**32
        ].append(finding)
    if any(
        len({finding.is_secret for finding in split}) < 2 for split in splits.values()
    ):
        raise ValueError(
            "too few labelled findings: training and calibration each need secrets and harmless ones"
        )

    train_set, holdout_set = (
        [finding[:3] for finding in split] for split in splits.values()
    )
    train_labels, holdout_labels = (
        np.array([finding.is_secret for finding in split]) for split in splits.values()
    )
    weights = fit_network(
        train_set, train_labels, settings.steps, settings.rate, settings.seed
    )
    logits = compute_logits(weights, holdout_set)
    calibration = fit_platt_scaling(logits, holdout_labels)
    probabilities = sigmoid(np.polyval(calibration, logits))
    is_key = np.array([len(candidate) >= KEY_LENGTH for _, candidate, _ in holdout_set])
    scores_by_length = (
        probabilities[holdout_labels & ~is_key],
        probabilities[holdout_labels & is_key],
    )
    short_threshold, long_threshold = (
        compute_recall_threshold(scores, settings.recall, settings.confidence)
        for scores in scores_by_length
    )
    return Scanner(
        weights, calibration, (min(0.5, short_threshold), min(0.5, long_threshold))
    )


def scan_secrets(docs_df: DataFrame, scanner: Scanner, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with each span's kind, start, end and calibrated probability, sorted by start and kind.

    Offsets are in code points and the end is exclusive. A pattern's span is its full match. Candidates that the
    network accepts and that pattern spans do not fully cover are reported with the kind ``model``.
    """
    return docs_df.withColumn(
        "secrets",
        map_values(
            sanitize_text(text), lambda: partial(find_spans, scanner), SPANS_SCHEMA
        ),
    )


def find_spans(scanner: Scanner, text: str) -> list[tuple[str, int, int, float]]:
    """Return the secret spans in a single text, as described in ``scan_secrets``."""
    matches = [
        (kind, match.span(), match.span(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for _, (start, end), _ in matches:
        covered[start:end] = True
    spans_to_score = matches + [
        ("model", span, span)
        for span in _find_candidate_spans(text)
        if not covered[slice(*span)].all()
    ]
    candidates = [
        _extract_candidate_context(text, *secret_span)
        for _, _, secret_span in spans_to_score
    ]
    spans = [
        (kind, *span, round(probability, 4))
        for (kind, span, _), candidate, probability in zip(
            spans_to_score, candidates, scanner.probabilities(candidates).tolist()
        )
        if kind in PATTERNS or scanner.accepts(candidate[1], probability)
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def sample_distinct(df: DataFrame, sample_size: int, seed: int) -> list[Row]:
    """Collect the ``sample_size`` distinct rows with the smallest seeded hashes.

    A plain top-k would collect ``sample_size`` rows from every task. Filtering out large hashes first limits
    the total across all tasks to about twice the sample size.
    """
    distinct_df = df.distinct()
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    expected_rank = (row_hash / 2.0**64 + 0.5) * distinct_df.count()
    return (
        distinct_df.where(expected_rank < 2 * sample_size + SAMPLE_MARGIN)
        .orderBy(row_hash)
        .limit(sample_size)
        .collect()
    )


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits (Platt, 1999) using Newton's method.

    Labels are smoothed with one pseudo-count per class, which keeps the fit finite on separable data.
    """
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])


def compute_recall_threshold(
    scores: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest threshold among the ``scores`` of true secrets that meets ``recall`` with ``confidence``.

    The number of scores below the true quantile is binomially distributed. Falls back to the lowest score if
    there are too few to reach the confidence level, or to 0 if there are none.
    """
    num_scores = len(scores)
    if not num_scores:
        return 0.0
    misses = np.arange(num_scores)
    log_binom_coeffs = np.cumsum(
        np.log(np.r_[1, (num_scores - misses[:-1]) / misses[1:]])
    )
    cdf = np.cumsum(
        np.exp(
            log_binom_coeffs
            + misses * math.log1p(-recall)
            + (num_scores - misses) * math.log(recall)
        )
    )
    return float(
        np.sort(scores)[max(0, np.searchsorted(cdf, 1 - confidence, "right") - 1)]
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping candidate spans, stripping trailing full stops from tokens outside password contexts."""
    password_matches = (
        PASSWORD_CONTEXT_PATTERN.finditer(text) if "://" in text or "=" in text else ()
    )
    password_spans = [match.span(match.lastindex) for match in password_matches]
    yield from password_spans
    for (_, start), (end, _) in pairwise(
        [(0, 0), *password_spans, (len(text), len(text))]
    ):
        for token_match in TOKEN_PATTERN.finditer(text, start, end):
            if SECRET_LIKE_PATTERN.search(candidate := token_match[0].rstrip(".")):
                yield token_match.start(), token_match.start() + len(candidate)


def _extract_candidate_context(text: str, start: int, end: int) -> SecretCandidate:
    return (
        text[max(0, start - CONTEXT_SIZE) : start],
        text[start:end],
        text[end : end + CONTEXT_SIZE],
    )
