"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.storage import materialise, passing_folder

LINKS_PER_TASK = 500_000
# A star graph contracts in two rounds under a fixed node ordering; long chains need new orderings.
ROUNDS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges (``left``, ``right``) a ``root`` that identifies its component.

    Each round relabels every node with the lowest-hash node among itself and its neighbours, then drops
    self-loops. The expected number of rounds is logarithmic in the size of the largest component.
    Partial aggregation ensures that a high-degree node's neighbours are never collected in one task.
    """
    with passing_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialise(_deduplicate_edges(edges), temp_dir)
        label_history = []
        while n_edges := edges.count():
            n_partitions = math.ceil(n_edges / LINKS_PER_TASK)
            labels = materialise(
                _find_min_neighbours(
                    edges, len(label_history) // ROUNDS_PER_ORDER
                ).coalesce(n_partitions),
                temp_dir,
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "left", labels), "right", labels
            )
            edges = materialise(
                _deduplicate_edges(contracted).coalesce(n_partitions), temp_dir
            )
            label_history.append(labels)
        roots = label_history.pop() if label_history else edges.toDF("node", "root")
        for labels in reversed(label_history):
            roots = _relabel_nodes(labels, "root", roots)
        return materialise(roots)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered.where(F.col("left") != F.col("right")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(c, F.lit(seed)).alias("place"), F.col(c).alias("name"))
        for c in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*endpoints).alias("first"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.name", "first.place").alias("root")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Map ``node_col`` through ``labels``, leaving unmatched nodes unchanged.

    Both sides are shuffled only for this join, which lets Spark split partitions skewed by high-degree nodes.
    """
    joined = df.join(labels.toDF(node_col, "new_name"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("new_name", node_col)).select(
        df.columns
    )
