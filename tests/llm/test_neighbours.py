import math

import numpy as np
import pyarrow as pa
import pytest

from fitmill.execution import create_small_dataframe
from fitmill.llm import neighbours, queries
from fitmill.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    nearest_cells,
    search,
)
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    write_dataframes,
    collect_sorted_tuples,
    with_clashing_columns,
)

EMBEDDING_FIELDS = "vec_id long, embedding array<double>"


def cosine(left, right):
    return (
        math.fsum(a * b for a, b in zip(left, right))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def exact_neighbour_pairs(vectors, k=5):
    def find_top_k(query_id):
        return sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-cosine(vectors[query_id], vectors[vec_id]), vec_id),
        )[:k]

    return [
        (query_id, vec_id)
        for query_id in sorted(vectors)
        if query_id % 50 == 0
        for vec_id in find_top_k(query_id)
    ]


def test_recall_and_exact_scores_on_all_embeddings(spark, large_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_rows(large_tables, "embeddings")
    }
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, large_tables))
    expected = exact_neighbour_pairs(vectors)
    assert [(query_id, rank) for query_id, rank, _, _ in actual] == [
        (query_id, 1 + i % 5) for i, (query_id, _) in enumerate(expected)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
    assert len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in actual} & set(expected)
    ) >= 0.95 * len(expected)


def test_hot_vector_is_split_across_blocks_and_ties_break_by_lowest_id(salting_spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 9))[rng.integers(12, size=1500)] + 0.2 * rng.normal(
        size=(1500, 9)
    )
    points[::3] = points[0]
    embeddings_df = create_small_dataframe(
        salting_spark, enumerate(points.tolist()), EMBEDDING_FIELDS
    )
    index = build_index(
        embeddings_df,
        settings=IndexSettings(fit_rows=300, recall_queries=20, lane_queries=4),
    )
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    expected = exact_neighbour_pairs(dict(enumerate(points.tolist())))
    assert index.cell_sizes.sum() == 1500
    assert [
        (row[0], row[2])
        for row in collect_sorted_tuples(search(index, queries_df, 5, depth=1500))
    ] == expected
    assert (
        measure_recall(index, queries_df, search(index, queries_df, 5, depth=150), 5)
        >= 0.9
    )


def test_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (1, [0.0, 1e-200]),
        (3, [0.0, -2.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    df = create_small_dataframe(spark, rows, EMBEDDING_FIELDS)
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(
            spark, write_dataframes(tmp_path, embeddings=with_clashing_columns(df))
        )
    )
    assert actual == [(0, 1, 2, pytest.approx(0.6)), (0, 2, 1, 0.0), (0, 3, 3, 0.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    vectors = {
        0: [2.0, 0.0],
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [-1.0] * 3,
        50: [1.0] * 3,
    }
    embeddings_df = create_small_dataframe(spark, vectors.items(), EMBEDDING_FIELDS)
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(
            spark, write_dataframes(tmp_path, embeddings=embeddings_df)
        )
    )
    assert actual == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (50, 1, 3, pytest.approx(-1))]
    with pytest.raises(ValueError, match="more than 1 length"):
        build_index(embeddings_df)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no row", "one row"])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    tables = write_dataframes(
        tmp_path, embeddings=create_small_dataframe(spark, rows, EMBEDDING_FIELDS)
    )
    assert queries.nearest_embeddings(spark, tables).count() == 0


def test_non_empty_cells_are_probed_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    first_dists = rng.random(7)
    second_dists = rng.random(7)
    sizes = rng.integers(0, 3, 49).tolist()
    expected = [
        cell
        for cell in np.argsort(np.add.outer(first_dists, second_dists).ravel())
        if sizes[cell]
    ]
    assert list(nearest_cells(first_dists, second_dists, sizes, 999)) == expected
    assert (
        list(
            nearest_cells(
                first_dists,
                second_dists,
                sizes,
                sum(sizes[cell] for cell in expected[:4]),
            )
        )
        == expected[:4]
    )


@pytest.mark.parametrize("scores_at_once", [1, 150, 2**20])
def test_block_reranks_only_cells_probed_by_each_query(monkeypatch, scores_at_once):
    monkeypatch.setattr(neighbours, "SCORES_AT_ONCE", scores_at_once)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 6))[rng.integers(20, size=60)]
    cells = rng.integers(15, size=60)
    probed_cells = [
        rng.choice(18, query_id % 5, replace=False).tolist() for query_id in range(11)
    ]
    block = neighbours._Block(
        pa.table({"vec_id": range(60), "vector": points.tolist(), "cell": cells}), 6
    )
    actual = block.nearest(
        np.arange(11), points[:11], 3, pa.array(probed_cells)
    ).to_pylist()
    for query_id, query_cells in enumerate(probed_cells):
        candidates = [
            vec_id
            for vec_id in range(60)
            if vec_id != query_id and cells[vec_id] in query_cells
        ]
        expected = sorted(
            candidates, key=lambda vec_id: -cosine(points[query_id], points[vec_id])
        )[:3]
        assert [
            row["vec_id"] for row in actual if row["query_id"] == query_id
        ] == expected
