import math
import re
import struct
from collections import Counter, defaultdict
from functools import reduce

import pytest
from xxhash import xxh64_intdigest

from fitmill.llm import queries
from fitmill.llm.mixing import MixSettings, find_exponent, mix
from tests.helpers import records, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    physical_plan,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def reference_weights(sizes, exponent):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights)


def tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["n_tokens"]
    return totals


def reference_mix(rows, exponent, seed=127, blocks=4096):
    """Return (doc_id, epoch) pairs, greedily selecting documents that bring each source closer to its token budget."""

    def spark_xxhash64(*fields):
        digest = reduce(
            lambda acc, field: xxh64_intdigest(field, acc),
            (struct.pack("<i", seed), *fields),
            42,
        )
        return digest - 2**64 * (digest >= 2**63)

    docs_by_source, selected = defaultdict(list), []
    for doc_id, text, source in rows:
        length = len(text.encode().split())
        docs_by_source[source].append(
            (
                spark_xxhash64(struct.pack("<q", doc_id), struct.pack("<q", length)),
                doc_id,
                length,
            )
        )
    sizes = [sum(length for _, _, length in docs) for docs in docs_by_source.values()]
    for (source, docs), size, weight in zip(
        docs_by_source.items(), sizes, reference_weights(sizes, exponent)
    ):
        remaining = max(
            min(round(weight * sum(sizes)), 4 * size),
            min(length for _, _, length in docs),
        )
        for epoch in range(remaining // size + 1):
            epoch_key = source.encode(), struct.pack("<i", epoch)
            sort_keys = [
                spark_xxhash64(*epoch_key, struct.pack("<q", doc_hash % blocks))
                for doc_hash, _, _ in docs
            ]
            for _, (_, doc_id, length) in sorted(zip(sort_keys, docs)):
                if abs(remaining - length) < remaining:
                    selected.append((doc_id, epoch))
                    remaining -= length
    return sorted(selected)


@pytest.mark.parametrize(
    "lengths",
    [
        {"long": [20_000, *[60] * 50], "short": [60] * 20},
        {"alone": [5000], "short": [60] * 20},
        {
            "long": [9000, 8000, 7000, *range(1, 200)],
            "a": [50] * 30,
            "b": [70] * 30,
            "c": [3] * 500,
        },
    ],
    ids=["one long text", "a source of one text", "several misfits"],
)
def test_long_documents_do_not_starve_their_source(either_spark, lengths):
    texts = [
        ("word " * length, source)
        for source, doc_lengths in lengths.items()
        for length in doc_lengths
    ]
    docs = [(doc_id, *fields) for doc_id, fields in enumerate(texts)]
    rows = records(mix(make_documents_df(either_spark, docs)))
    assert sorted((row["doc_id"], row["epoch"]) for row in rows) == reference_mix(
        docs, rows[0]["exponent"]
    )
    sampled_tokens = tokens_by_source(rows)
    budget = sum(map(sum, lengths.values()))
    assert sampled_tokens.keys() == lengths.keys()
    assert all(
        sampled_tokens[row["source"]] >= 0.9 * row["weight"] * budget for row in rows
    )


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    sizes = [9000, 450, 450, 100]

    def solve_exponent(**settings):
        return find_exponent(Counter(sizes), 10_000, MixSettings(**settings))

    assert entropy(
        reference_weights(sizes, solve_exponent(target_entropy=1.5, max_epochs=99))
    ) == pytest.approx(1.5)
    assert reference_weights(sizes, solve_exponent(target_entropy=1.5, max_epochs=3))[
        -1
    ] * 10_000 == pytest.approx(300)
    assert (
        solve_exponent(target_entropy=0.1),
        solve_exponent(target_entropy=5, max_epochs=99),
    ) == (1, 0)
    assert solve_exponent(max_epochs=1) == pytest.approx(1)
    with pytest.raises(ValueError, match="budget"):
        solve_exponent(max_epochs=0.5)


def test_source_mix_meets_each_token_budget(spark, small_tables):
    result_df = queries.source_mix(spark, small_tables)
    assert not re.search("hashpartitioning|Python|Arrow", physical_plan(result_df))
    rows = records(result_df)
    lengths = defaultdict(list)
    for doc in read_input_rows(small_tables, "documents"):
        lengths[doc["source"]].append(len(doc["text"].encode().split()))
    sizes = [sum(doc_lengths) for doc_lengths in lengths.values()]
    weights = reference_weights(sizes, rows[0]["exponent"])
    base_entropy = entropy(reference_weights(sizes, 1))
    assert entropy(weights) == pytest.approx(
        base_entropy + 0.75 * (math.log2(len(sizes)) - base_entropy)
    )
    sampled_tokens = tokens_by_source(rows)
    for (source, doc_lengths), weight in zip(lengths.items(), weights):
        assert (
            abs(round(weight * sum(sizes)) - sampled_tokens[source])
            <= max(doc_lengths) / 2
        )
    assert all(
        row["realised_share"]
        == pytest.approx(sampled_tokens[row["source"]] / sampled_tokens.total())
        for row in rows
    )
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_input_rows(small_tables, "documents")
    ]
    assert sorted((row["doc_id"], row["epoch"]) for row in rows) == reference_mix(
        docs, rows[0]["exponent"]
    )
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)


def test_small_sources_are_upsampled_evenly_and_reshuffled_each_epoch(either_spark):
    docs_df = make_documents_df(
        either_spark,
        [(key, "ten words " * 5, None if key < 100 else "hot") for key in range(1000)],
    )
    settings = MixSettings(target_entropy=entropy([0.75, 0.25]), blocks=64)
    rows = records(mix(with_clashing_columns(docs_df), settings))
    assert_clashing_columns_kept(rows)
    assert tokens_by_source(rows) == {"hot": 7500, None: 2500}
    assert Counter(Counter(row["doc_id"] for row in rows).values()) == {
        1: 750,
        2: 50,
        3: 50,
    }
    ordered_rows = sorted(rows, key=lambda row: (row["progress"], row["doc_id"]))
    small_source_ids = [row["doc_id"] for row in ordered_rows if row["source"] is None]
    first_epoch = small_source_ids[:100]
    second_epoch = small_source_ids[100:200]
    assert (
        sorted(first_epoch) == sorted(second_epoch) == list(range(100))
        and first_epoch != second_epoch
    )
    assert sum(row["source"] is None for row in ordered_rows[:500]) == pytest.approx(
        125, abs=40
    )
    rerun_df = mix(docs_df.repartition(7), settings)
    assert collect_sorted_tuples(rerun_df, "doc_id", "epoch") == sorted(
        (row["doc_id"], row["epoch"]) for row in rows
    )


def test_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        (None, "one"),
        (None, "one"),
    ]
    assert collect_sorted_tuples(
        mix(make_documents_df(spark, rows)), "doc_id", "epoch"
    ) == [(key, 0) for key, _ in rows[3:]]
    assert mix(make_documents_df(spark, rows), MixSettings(budget=0)).count() == 0
    assert mix(make_documents_df(spark, [])).count() == 0
