"""Approximate nearest neighbours by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of nearest centroids defines its
*cell*. A query uses a heap to probe cells in order of summed distance until it has enough candidates,
which are then reranked by exact cosine similarity. The required search depth depends on how clustered
the data is, so it is calibrated against brute-force search on a sample of the queries.

For reranking, cells are packed into blocks of bounded size (a large cell spans several), and the queries
probing a block are split into salt buckets (``lane``) of bounded size. One task handles each (block, bucket) pair.

Rows are ignored if their id is null, or their vector is null, zero or contains a null or non-finite component.
Cosine similarity requires equal dimensions, so an index supports a single dimension and ``search_by_dimension``
builds one index for each. Rows are deduplicated by id and dimension, keeping the smallest vector. Ties are broken
by the smaller id. Empty input produces an empty result.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.arrays import rebatch, to_matrix
from fitmill.defaults import SEED
from fitmill.execution import collect_at_most, get_task_slots
from fitmill.functions.draws import seeded_hash, uniform
from fitmill.llm.lookups import join_lookup
from fitmill.operators.ranks import top_n_per_group
from fitmill.storage import materialise

PROBE_SCHEMA = "vec_id long, vector array<double>, block long, cells array<int>"
RESULT_SCHEMA = "query_id long, vec_id long, score double, cell long"
ROW_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 32
SCORES_AT_ONCE = 2**20
MIN_BLOCKS = 64
MAX_DISTINCT_DIMENSIONS = 64
# Well above the rounding error of a matrix product of unit vectors.
SHORTLIST_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """``fit_rows`` caps the sample used to fit centroids, and ``recall_queries`` caps the sample used to measure
    recall. ``most_centroids`` caps the centroids per half, which bounds the data collected and broadcast.
    """

    rows_per_cell: int = 8
    most_centroids: int = 1024
    fit_rows: int = 32_768
    fit_iterations: int = 12
    target_recall: float = 0.97
    recall_queries: int = 256
    block_rows: int = 16_384
    lane_queries: int = 4096
    seed: int = SEED


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized codebooks for the two vector halves. Cell i * len(second) + j corresponds to centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(
            _l2_normalise(vectors), [self.first.shape[1]]
        )
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index. ``entries`` holds the ``vec_id``, ``vector`` and ``cell`` of every indexed row."""

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    settings: IndexSettings


def search_by_dimension(
    df: DataFrame,
    queries_df: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Run ``search`` per vector dimension, matching each query against the rows of ``df`` with the same dimension."""
    dimensions_df = (
        _filter_valid_vectors(queries_df, key, vector)
        .select(F.size("vector"))
        .distinct()
    )
    results = []
    for (dimensions,) in collect_at_most(
        dimensions_df, MAX_DISTINCT_DIMENSIONS, "different lengths of query vectors"
    ) or [(0,)]:
        subset_df, query_subset_df = (
            input_df.where(F.size(vector) == dimensions)
            for input_df in (df, queries_df)
        )
        results.append(
            search(
                build_index(subset_df, key, vector, settings),
                query_subset_df,
                k,
                key,
                vector,
            )
        )
    return reduce(DataFrame.union, results)


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> MultiIndex:
    """Fit centroids on a bounded sample and assign each row to a cell. Fails if vector dimensions differ."""
    dimensions_df = (
        _filter_valid_vectors(df, key, vector)
        .groupBy(F.size("vector").alias("dimensions"))
        .count()
    )
    ((dimensions, count),) = collect_at_most(
        dimensions_df, 1, "length of vectors for one index"
    ) or [(2, 0)]
    vectors_df = _deduplicate_by_id(_filter_valid_vectors(df, key, vector), dimensions)
    sample = _l2_normalise(
        _sample(vectors_df, settings.fit_rows, dimensions, settings.seed)[1]
    )
    num_centroids = min(
        settings.most_centroids,
        len(sample),
        math.ceil(math.sqrt(count / settings.rows_per_cell)),
    )
    halves = np.hsplit(sample, [dimensions // 2])
    codebooks = Codebooks(
        *(_k_means(half, num_centroids, settings.fit_iterations) for half in halves)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROW_BATCH_SIZE):
            yield from batch.append_column(
                "cell", [codebooks.cells(to_matrix(batch["vector"], dimensions))]
            ).to_batches()

    entries_df = materialise(
        vectors_df.mapInArrow(
            assign_cells, "vec_id long, vector array<double>, cell long"
        )
    )
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries_df, dimensions, codebooks, cell_sizes, settings)


def search(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    depth: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` neighbours, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    At least ``depth`` candidates are reranked per query. By default, ``depth`` is calibrated to the target recall.
    """
    valid_queries_df = materialise(
        _deduplicate_by_id(
            _filter_valid_vectors(queries_df, key, vector), index.dimensions
        )
    )
    depth = max(
        k + 1, _depth_for_recall(index, valid_queries_df, k) if depth is None else depth
    )
    dimensions = index.dimensions
    codebooks = index.codebooks
    settings = index.settings
    block_rows = min(settings.block_rows, int(index.cell_sizes.sum()) // MIN_BLOCKS + 1)
    # With entries ordered by cell, each cell spans a contiguous range of blocks.
    ends = np.cumsum(index.cell_sizes)
    layout = queries_df.sparkSession.sparkContext.broadcast(
        (ends - index.cell_sizes, index.cell_sizes)
    )

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        starts, sizes = (values[cells.to_numpy()] for values in layout.value)
        return pa.array((starts + hashes.to_numpy() % sizes) // block_rows)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, sizes = (values.tolist() for values in layout.value)
        for batch in rebatch(batches, QUERY_BATCH_SIZE):
            probes: dict[tuple[int, int], list[int]] = {}
            for query_idx, distances in enumerate(
                zip(*codebooks.distances(to_matrix(batch["vector"], dimensions)))
            ):
                for cell in nearest_cells(*distances, sizes, depth):
                    for block in range(
                        starts[cell] // block_rows,
                        (starts[cell] + sizes[cell] - 1) // block_rows + 1,
                    ):
                        probes.setdefault((query_idx, block), []).append(cell)
            if probes:
                query_indices, blocks = map(list, zip(*probes))
                probe_table = batch.take(query_indices).append_column("block", [blocks])
                yield from probe_table.append_column(
                    "cells", pa.array(probes.values(), pa.list_(pa.int32()))
                ).to_batches()

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        ids = probes["vec_id"].to_numpy()
        vectors = to_matrix(probes["vector"], dimensions)
        return _Block(entries, dimensions).nearest(
            ids, vectors, k, probes["cells"].combine_chunks()
        )

    num_queries = max(1, valid_queries_df.count())
    slots = get_task_slots(valid_queries_df.sparkSession)
    num_partitions = max(
        min(slots, math.ceil(num_queries / QUERY_BATCH_SIZE)),
        math.ceil(num_queries / ROW_BATCH_SIZE),
    )
    probes_df = materialise(
        valid_queries_df.repartition(num_partitions).mapInArrow(
            generate_probes, PROBE_SCHEMA
        )
    )
    probe_counts_df = materialise(
        probes_df.groupBy(F.col("block").alias("key")).count()
    )
    num_buckets = F.ceil(F.col("visited.count") / settings.lane_queries)
    blocked_df = index.entries.withColumn(
        "block", assign_block("cell", F.xxhash64("vec_id"))
    )
    replicated_df = blocked_df.join(
        probe_counts_df.select(
            F.col("key").alias("block"), F.struct("count").alias("visited")
        ),
        "block",
    )
    replicated_df = replicated_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_df = join_lookup(
        probes_df,
        F.col("block"),
        probe_counts_df,
        "visited",
        salt=F.col("vec_id"),
        counts=probe_counts_df,
    )
    salted_df = salted_df.withColumn("lane", F.pmod(F.xxhash64("vec_id"), num_buckets))
    candidates_df = (
        replicated_df.groupBy("block", "lane")
        .cogroup(salted_df.groupBy("block", "lane"))
        .applyInArrow(rerank, RESULT_SCHEMA)
    )
    return _top_k_per_query(candidates_df, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: MultiIndex,
    queries_df: DataFrame,
    results_df: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Measure recall@k of ``results_df`` against brute-force search on a fresh sample of the queries."""
    valid_queries_df = _deduplicate_by_id(
        _filter_valid_vectors(queries_df, key, vector), index.dimensions
    )
    settings = index.settings
    sample = _sample(
        valid_queries_df, settings.recall_queries, index.dimensions, settings.seed + 1
    )
    joined_df = (
        _brute_force(index, *sample, k)
        .drop("rank")
        .join(results_df, ["query_id", "vec_id"], "left")
    )
    hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def nearest_cells(
    first_dists: np.ndarray, second_dists: np.ndarray, sizes: list[int], depth: int
) -> Iterator[int]:
    """Yield non-empty cells in order of summed distance until they cover ``depth`` entries."""
    first_order = np.argsort(first_dists, kind="stable").tolist()
    second_order = np.argsort(second_dists, kind="stable").tolist()
    first_sorted = first_dists[first_order].tolist()
    second_sorted = second_dists[second_order].tolist()
    heap = [(first_sorted[0] + second_sorted[0], 0, 0)] if first_order else []
    while heap and depth > 0:
        _, i, j = heapq.heappop(heap)
        cell = first_order[i] * len(second_order) + second_order[j]
        if sizes[cell]:
            depth -= sizes[cell]
            yield cell
        # Each pair is pushed by exactly one predecessor, so the heap never contains duplicates.
        if j + 1 < len(second_order):
            heapq.heappush(heap, (first_sorted[i] + second_sorted[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first_order):
            heapq.heappush(heap, (first_sorted[i + 1] + second_sorted[0], i + 1, 0))


class _Block:
    """A block of index entries held in task memory for reranking."""

    def __init__(self, entries: pa.Table, dimensions: int):
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _rescale(to_matrix(entries["vector"], dimensions))
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))

    def nearest(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        cells: pa.ListArray | None = None,
    ) -> pa.Table:
        """Return each query's ``k`` nearest entries, excluding its own id and restricted to its ``cells`` if given."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        batch_size = SCORES_AT_ONCE // (len(self.ids) + 1) + 1
        for start in range(0, len(ids) if len(self.ids) else 0, batch_size):
            batch = slice(start, start + batch_size)
            mask = (self.ids != ids[batch, None]) & (
                cells is None or self._lies_in(cells[batch])
            )
            query_indices, rows, scores = self._best(_rescale(queries[batch]), mask, k)
            results.append((ids[batch][query_indices], rows, scores))
        query_ids, rows, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[rows],
                "score": scores,
                "cell": self.cells[rows],
            }
        )

    def _lies_in(self, cells: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the entries that belong to each list of cells."""
        block_cells, inverse = np.unique(self.cells, return_inverse=True)
        probed_cells = cells.flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(cells)), cells.value_lengths().to_numpy()
        )
        in_block = np.isin(probed_cells, block_cells)
        mask = np.zeros((len(cells), len(block_cells)), bool)
        mask[
            query_indices[in_block],
            np.searchsorted(block_cells, probed_cells[in_block]),
        ] = True
        return mask[:, inverse]

    def _best(
        self, queries: np.ndarray, among: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (query, row, score) for each query's top ``k`` in mask ``among``, shortlisted by a matrix product."""
        query_norms = np.sqrt((queries * queries).sum(axis=1))
        if len(self.ids) > k:
            approx_scores = np.where(
                among,
                (queries / query_norms[:, None]) @ self.vectors.T / self.norms,
                -np.inf,
            )
            among = among & (
                approx_scores
                >= np.partition(approx_scores, -k, axis=1)[:, [-k]] - SHORTLIST_MARGIN
            )
        query_indices, rows = np.nonzero(among)
        # Rescore each pair: a matrix product may round identical rows differently and break ties arbitrarily.
        chunks = np.array_split(np.arange(len(rows)), len(rows) // ROW_BATCH_SIZE + 1)
        dot_products = np.concatenate(
            [
                (self.vectors[rows[chunk]] * queries[query_indices[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dot_products / (self.norms[rows] * query_norms[query_indices])
        ranks = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        top_k = np.lexsort((self.ids[rows], -scores, query_indices))[ranks < k]
        return query_indices[top_k], rows[top_k], scores[top_k]


def _depth_for_recall(index: MultiIndex, queries_df: DataFrame, k: int) -> int:
    """Estimate the search depth needed to reach the target recall, using a sample of the queries."""
    settings = index.settings
    ids, vectors = _sample(
        queries_df, settings.recall_queries, index.dimensions, settings.seed
    )
    distances = dict(zip(ids, zip(*index.codebooks.distances(vectors))))
    depths = []
    for neighbour in _brute_force(index, ids, vectors, k).collect():
        cell_dists = np.add.outer(*distances[neighbour.query_id]).ravel()
        depths.append(index.cell_sizes[cell_dists <= cell_dists[neighbour.cell]].sum())
    return (
        int(np.quantile(depths, settings.target_recall, method="higher"))
        if depths
        else 0
    )


def _brute_force(
    index: MultiIndex, ids: list[int], vectors: np.ndarray, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries by scanning all entries."""
    dimensions = index.dimensions

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROW_BATCH_SIZE):
            yield from _Block(batch, dimensions).nearest(
                np.array(ids, np.int64), vectors, k
            ).to_batches()

    return _top_k_per_query(index.entries.mapInArrow(scan_partition, RESULT_SCHEMA), k)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, place="rank"
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.select(
        F.col(key).cast("long").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return typed_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    return (
        vectors_df.where(F.size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(
    vectors_df: DataFrame, count: int, dimensions: int, seed: int
) -> tuple[list[int], np.ndarray]:
    """Return the ids and vectors of up to ``count`` random rows, prefiltering to about twice that many in total."""
    random_key = uniform(seeded_hash("vec_id", seed, "sample"))
    sample = (
        vectors_df.where(random_key * vectors_df.count() < 2 * count)
        .orderBy(random_key)
        .limit(count)
        .toArrow()
    )
    return sample["vec_id"].to_pylist(), to_matrix(sample["vector"], dimensions)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two to prevent overflow when squaring, while preserving cosine similarity exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, count: int, iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that one very frequent vector cannot take up many centroids."""
    if not points.size:
        return np.zeros((count, points.shape[1]))
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[np.arange(count) % len(points)]
    chunks = np.array_split(points, math.ceil(len(points) / ROW_BATCH_SIZE))
    for _ in range(iterations):
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=count)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
