import random
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fitmill.execution import create_small_dataframe
from fitmill.llm import order_minhash
from fitmill.llm.order_minhash import (
    SketchSettings,
    signature_to_hex,
    signature_similarity,
    with_signature,
    with_signatures,
)
from tests.helpers import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    physical_plan,
    random_text,
    with_clashing_columns,
)


def reference_signature(text, settings):
    """Yield each slot's lowest-ranked k-mer hashes in text order, hashing repeats with their occurrence number."""
    data = (text or "").encode()
    occurrences = Counter()
    hashes = []
    for start in range(max(1, len(data) - settings.kmer_bytes + 1)):
        kmer_hash = xxh64_intdigest(data[start : start + settings.kmer_bytes], 42) >> 32
        repeat_hash = xxh64_intdigest(
            struct.pack("<i", occurrences[kmer_hash]),
            xxh64_intdigest(struct.pack("<Q", kmer_hash << 32), 42),
        )
        hashes.append(repeat_hash >> 32 if occurrences[kmer_hash] else kmer_hash)
        occurrences[kmer_hash] += 1
    hashes = np.array(hashes)
    for slot in range(settings.slots):
        order = np.argsort(
            (hashes + 2**31 - slot * 2**32 // settings.slots) % 2**32, kind="stable"
        )
        yield (hashes[np.sort(np.resize(order, settings.tuple_size))] << 32).tolist()


def compute_similarities(spark, original, variants, settings=SketchSettings(slots=512)):
    pairs_df = create_small_dataframe(
        spark, enumerate(variants), "n int, other string"
    ).withColumn("text", F.lit(original))
    signatures_df = with_signature(
        with_signature(pairs_df, settings=settings), "other", "theirs", settings
    )
    return [
        similarity
        for _, similarity in sorted(
            signatures_df.select(
                "n", signature_similarity("signature", "theirs")
            ).collect()
        )
    ]


@pytest.mark.parametrize(
    "settings", [SketchSettings(), SketchSettings(kmer_bytes=2, tuple_size=3, slots=7)]
)
def test_signatures_match_reference(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500,
        "twelve bytes",
        "thirteen byte",
        random_text(1, 40) * 3,
        random_text(2, 15_000),
        "one",
    ]
    reference_rows = [
        (text, list(reference_signature(text, settings))) for text in texts
    ]
    df = create_small_dataframe(
        spark, reference_rows, "text string, tuples array<array<long>>"
    )
    df = df.withColumn(
        "expected", F.transform("tuples", lambda slot_hashes: F.hash(slot_hashes))
    )
    rows = records(
        with_signature(df, settings=settings).withColumn(
            "digits", signature_to_hex("signature")
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["signature"] == row["expected"]
        assert (
            row["digits"] == struct.pack(f">{settings.slots}i", *row["signature"]).hex()
        )


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", SketchSettings()),
        ("salting_spark", SketchSettings(kmer_bytes=2, tuple_size=3, slots=7)),
    ],
)
def test_splitting_texts_across_tasks_preserves_signatures(
    request, monkeypatch, session, settings
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 900,
        random_text(1, 40) * 3,
        random_text(1, 40) * 3,
        "漢🙂" * 99,
        random_text(2, 300),
    ]
    texts += [random_text(3, 99)[:length] for length in (257, 258, 267, 268)]
    docs_df = with_clashing_columns(
        make_documents_df(request.getfixturevalue(session), enumerate(texts))
    )
    expected = collect_by_key(with_signature(docs_df, settings=settings), "doc_id")
    monkeypatch.setattr(order_minhash, "ROW_BYTES", 5)
    monkeypatch.setattr(order_minhash, "STRETCH_BYTES", 256)
    chunked_df = with_signature(docs_df, settings=settings)
    assert (
        "Join" in physical_plan(chunked_df)
        and collect_by_key(chunked_df, "doc_id") == expected
    )


def test_both_text_columns_share_one_scan_for_long_texts(spark, monkeypatch):
    texts = [None, "", "short", random_text(1, 60), random_text(2, 80)]
    expected = dict(
        with_signature(
            create_small_dataframe(spark, zip(texts), "text string"), most_bytes=1000
        ).collect()
    )
    pairs = list(zip(texts, texts[1:] + texts[:1]))
    scan_calls = []
    original_fn = order_minhash._thinned_circles
    monkeypatch.setattr(order_minhash, "ROW_BYTES", 100)
    monkeypatch.setattr(
        order_minhash,
        "_thinned_circles",
        lambda *args: scan_calls.append(args) or original_fn(*args),
    )
    # Each column's signature overwrites the other input column.
    signatures_df = with_signatures(
        create_small_dataframe(spark, pairs, "old string, new string"),
        {"new": "old", "old": "new"},
    )
    assert sorted(map(tuple, signatures_df.collect())) == sorted(
        (expected[new], expected[old]) for old, new in pairs
    )
    assert len(scan_calls) == 1


def test_similarity_decreases_with_edit_count(spark):
    text, rng = random_text(3, 1500), random.Random(0)

    def apply_random_edits(count):
        chars = list(text)
        for pos in rng.sample(range(len(chars)), count):
            chars[pos] = rng.choice(["", "X", f"{chars[pos]}X"])
        return "".join(chars)

    scores = compute_similarities(
        spark,
        text,
        [*map(apply_random_edits, (0, 20, 100, 300, 800)), random_text(4, 1500)],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and (scores[0], scores[-1]) == (1, 0)
        and scores[1] > 0.85
    )


def test_reordered_and_repeated_passages_reduce_similarity_despite_same_kmers(spark):
    first = random_text(5, 800)
    second = random_text(6, 800)
    swapped, doubled = compute_similarities(
        spark, first + second, [second + first, (first + second) * 2]
    )
    # Swapping reverses half of all k-mer pairs. In the doubled text, a quarter of the pairs are two first occurrences.
    assert (swapped, doubled) == (
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0.25, abs=0.08),
    )


def test_preserves_other_columns_and_overwrites_existing_signature(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, None), (2, ""), (None, "x")])
    )
    docs_df = docs_df.selectExpr("*", "'old' AS signature", "7 AS _signature_entries")
    signatures_df = with_signature(docs_df)
    rows = collect_by_key(signatures_df, "doc_id")
    assert_clashing_columns_kept(list(rows.values()))
    assert (
        signatures_df.columns == docs_df.columns and rows[1]["_signature_entries"] == 7
    )
    assert rows[1]["signature"] == rows[2]["signature"] != rows[None]["signature"]
    assert signatures_df.select(
        signature_similarity("signature", F.lit(None).cast("array<int>"))
    ).first() == (None,)


def test_plan_has_no_shuffle_or_python_udf(spark, small_tables):
    plan = physical_plan(
        with_signature(spark.read.parquet(f"{small_tables}/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )


def test_empty_input_and_invalid_settings(spark):
    assert with_signature(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        SketchSettings(slots=0)
