"""Tests for one-vs-rest AUC: correctness against a pairwise reference, and shuffle cost."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.execution import create_small_dataframe
from fitmill.operators.skew import split_by_group_size
from fitmill.plans.evaluation import multiclass, sql
from fitmill.sources.tables import read_table
from tests.helpers import assert_matches_sql

FIELDS = "run string, label int, probabilities array<double>"
SCORE_COUNT_EXPR = "size(positive) + size(negative)"


def outputs():
    """Return rows for a large run with many tied scores, a run with a null name, a tiny run and a single-class run."""
    rng, rows = np.random.default_rng(0), []
    for run, count in {"large": 3000, None: 400, "tiny": 5}.items():
        for label in rng.integers(3, size=count).tolist():
            scores = np.where(
                rng.random(4) < 0.35,
                0.5,
                np.round(rng.normal(size=4) + np.eye(4)[label], 2),
            )
            rows.append(
                (
                    run,
                    label,
                    [
                        None if rng.random() < 0.02 else score
                        for score in scores[: rng.integers(3, 5)]
                    ],
                )
            )
    return [
        *rows,
        ("tiny", None, [9.0] * 3),
        ("tiny", 0, None),
        ("tiny", 1, []),
        *[("single", 0, [0.1, 0.9])] * 2,
    ]


def reference_pairwise_auc(rows):
    aucs, positive_count = [], 0
    for class_id in range(4):
        labelled = [
            (label, scores[class_id])
            for _, label, scores in rows
            if label is not None and len(scores or ()) > class_id
        ]
        positives, negatives = (
            [
                s
                for label, s in labelled
                if s is not None and (label == class_id) == is_positive
            ]
            for is_positive in (True, False)
        )
        positive_count += len(positives)
        if positives and negatives:
            aucs.append(
                (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
            )
    return [
        positive_count,
        len(aucs),
        pytest.approx(np.mean(aucs), abs=1e-12) if aucs else None,
    ]


@pytest.mark.parametrize(
    ("marks", "small_runs"), [(2**20, {"tiny": 8, "single": 2}), (1, {})]
)
def test_split_keeps_groups_intact_and_never_classifies_large_as_small(
    spark, marks, small_runs
):
    split_dfs = split_by_group_size(
        create_small_dataframe(spark, outputs(), FIELDS), ["run"], 8, marks
    )
    small_counts, large_counts = (
        dict(df.groupBy("run").count().collect()) for df in split_dfs
    )
    assert small_counts == small_runs and not small_counts.keys() & large_counts.keys()
    assert small_counts | large_counts == {
        "large": 3000,
        None: 400,
        "tiny": 8,
        "single": 2,
    }


def test_auc_matches_sql_for_mixed_epoch_sizes(spark, small_tables):
    def compute_aucs_with_median_threshold(spark, tables):
        outputs_df = read_table(spark, tables, "step_outputs")
        sizes_df = (
            outputs_df.where("task = 'multiclass'")
            .groupBy("run_id", "epoch", "phase")
            .count()
        )
        median_size, max_size = sizes_df.agg(F.median("count"), F.max("count")).first()
        assert median_size < max_size
        return multiclass.compute_epoch_aucs(outputs_df, int(median_size))

    assert_matches_sql(
        spark, small_tables, compute_aucs_with_median_threshold, sql.ONE_VS_REST_AUC
    )


def test_small_epochs_use_one_shuffle(spark, small_tables):
    plan = (
        multiclass.one_vs_rest_auc(spark, small_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
