import random
import re

import numpy as np
import pytest
import xxhash

from fitmill.execution import create_small_dataframe
from fitmill.llm import queries, simhash
from fitmill.llm.components import connected_components
from tests.helpers import records, shuffle_row_counts, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(ids, fingerprints, radius):
    """Return the minimum ID in each row's connected component, using all-pairs Hamming distances."""
    fingerprints = np.array(fingerprints, np.uint64)
    component_ids = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while (
        (
            updated_ids := np.where(adjacency, component_ids, component_ids.max()).min(
                axis=1
            )
        )
        < component_ids
    ).any():
        component_ids = updated_ids
    return component_ids.tolist()


def signed(number):
    return number - (number >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark, small_tables):
    docs = read_input_rows(small_tables, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = sorted(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            reference_component_ids(ids, fingerprints, 4),
        )
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, small_tables))
        == expected
    )


@pytest.mark.parametrize("radius", [3, 4])
def test_groups_match_brute_force_for_dense_cluster_chain_and_radius_boundary(
    salting_spark, radius
):
    rng = random.Random(radius)

    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_random_bits(chain[-1], radius))
    originals = [rng.getrandbits(64) for _ in range(150)]
    perturbed = [flip_random_bits(bits, i % 7) for i, bits in enumerate(originals)]
    cluster = [flip_random_bits(centre, rng.randint(0, 6), 20) for _ in range(400)]
    fingerprints = [*cluster, *[centre] * 300, *chain, *originals, *perturbed]
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    fingerprints_df = create_small_dataframe(
        salting_spark, zip(ids, map(signed, fingerprints)), "id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, radius)
    assert collect_sorted_tuples(groups_df, "id", "component_id") == sorted(
        zip(ids, reference_component_ids(ids, fingerprints, radius))
    )


@pytest.mark.parametrize("radius", range(7))
def test_finds_edges_for_any_split_of_differing_bits_between_halves(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "VARIANTS_PER_TASK", 2**14 if radius <= 4 else 2**20)
    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", simhash.VARIANTS_PER_TASK // 8)
    rng, pairs = random.Random(radius), []
    for n_low, n_high in [
        (n_low, n_high)
        for n_low in range(radius + 2)
        for n_high in range(radius + 2 - n_low)
    ] * 10:
        bits, flip_positions = rng.getrandbits(64), rng.sample(
            range(32), n_low
        ) + rng.sample(range(32, 64), n_high)
        pairs.append(
            (
                len(flip_positions),
                frozenset(
                    map(signed, (bits, bits ^ sum(1 << bit for bit in flip_positions)))
                ),
            )
        )
    fingerprints_df = create_small_dataframe(
        spark, [(bits,) for _, pair in pairs for bits in pair], "fingerprint long"
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_tuples(simhash.find_hamming_edges(fingerprints_df, radius)),
        )
    )
    assert edges == {pair for distance, pair in pairs if 0 < distance <= radius}


@pytest.mark.parametrize(("count", "task_bits"), [(100, 4), (600, 6)])
def test_doubling_tasks_adds_two_shuffle_rows_per_fingerprint(
    spark, monkeypatch, count, task_bits
):
    monkeypatch.setattr(simhash, "VARIANTS_PER_TASK", 2**14)
    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", 2**11)
    rng = random.Random(count)
    fingerprints_df = create_small_dataframe(
        spark,
        [(signed(rng.getrandbits(64)),) for _ in range(count)],
        "fingerprint long",
    )
    assert (
        count
        < sum(shuffle_row_counts(simhash.find_hamming_edges(fingerprints_df)))
        <= count * (2 * task_bits + 2)
    )


def test_null_and_duplicate_ids_are_grouped_correctly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_PER_TASK", 2**9)
    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", 2**6)
    outer_bits = signed(0b11 << 62 | 0b11)
    middle_bits = 0xFFFF << 24
    rows = [
        (None, 0),
        (7, outer_bits),
        (7, outer_bits),
        (9, outer_bits | 0b1111 << 30),
        (7, -1),
        (3, -16),
        (None, middle_bits),
        (None, middle_bits),
    ]
    groups_df = simhash.group_fingerprints(
        create_small_dataframe(spark, rows, "id long, fingerprint long")
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(
        (*row, component_id)
        for row, component_id in zip(rows, [7, 7, 7, 7, 3, 3, None, None])
    )


def test_edge_case_rows(spark):
    long_text = random_text(1, 80_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text, long_text.upper() + " more"])]
    rows += [(None, "one"), (None, "two"), (3, "one"), (3, "own")]
    groups_df = simhash.group_by_simhash(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    component_ids = [0, 0, 0, 3, 4, 5, 6, 7, 7, 3, None, 3, 3]
    expected = (
        (key, signed(reference_fingerprint(text)), component_id)
        for (key, text), component_id in zip(rows, component_ids)
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(expected)
    assert simhash.group_by_simhash(make_documents_df(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 60)
    null_id_text = random_text(3, 60)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, other_text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [*rows, (None, null_id_text), (None, null_id_text), (8, None), (9, "")],
        )
    )
    deduped_rows = records(simhash.drop_near_duplicates(docs_df))
    expected = [(2, text + " more"), (5, other_text), (8, None), (None, null_id_text)]
    assert sort_rows((row["doc_id"], row["text"]) for row in deduped_rows) == expected
    assert_clashing_columns_kept(deduped_rows)
    assert list(deduped_rows[0]) == docs_df.columns


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(40)),
        *((node, 1000) for node in range(1001, 1300)),
        (0, 1),
        (7, 7),
    ]
    roots = dict(
        collect_sorted_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "left long, right long")
            )
        )
    )
    assert len(roots) == 41 + 300 and roots[0] != roots[1000]
    assert all(
        root == roots[0 if node < 1000 else 1000] for node, root in roots.items()
    )


def test_saturated_filter_does_not_affect_deduplication(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_FILTER_WORDS", 1)
    rows = [(doc_id, random_text(doc_id % 100, 40)) for doc_id in range(600)] + [
        (7, random_text(7, 40))
    ] * 50
    assert (
        collect_sorted_tuples(
            simhash.drop_near_duplicates(make_documents_df(spark, rows)),
            "doc_id",
            "text",
        )
        == rows[:100]
    )
