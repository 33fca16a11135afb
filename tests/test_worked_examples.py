"""Small synthetic test cases with hand-calculated expected results."""

import pytest
from pytest import approx

from fitmill.operators.predictions import summarize_predictions
from fitmill.plans.evaluation import multiclass
from fitmill.plans.runs import selection
from tests.helpers import NAN, write_tables

# Run ID -> (monitor mode, early stopping patience, monitored value per epoch).
RUNS = {
    1: ("max", 3, [0.50, 0.60, 0.60, 0.62, 0.61, 0.62, 0.60, 0.70]),
    2: ("max", None, [0.70, NAN, 0.40]),
    3: ("min", 1, [0.90, 0.80, 0.30]),
    4: ("max", 2, [0.80, 0.80, 0.80]),
}


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    learning_rates = [
        {"param": "learning_rate", "setting": setting} for setting in ("0.1", "0.01")
    ]
    runs = [
        {
            "run_id": run_id,
            "experiment": "xray",
            "monitor": "valid_f1",
            "monitor_mode": mode,
            "patience": patience,
        }
        for run_id, (mode, patience, _) in RUNS.items()
    ]
    runs[0]["params"] = learning_rates
    log_lines = [
        {"run_id": run_id, "line_no": 10 + epoch, "epoch": epoch, "valid_f1": value}
        for run_id, (_, _, values) in RUNS.items()
        for epoch, value in enumerate(values)
    ]
    # Edge cases: a superseded epoch attempt, a later line missing the monitored metric, and a line with no epoch.
    log_lines += [
        {"run_id": 1, "line_no": 1, "epoch": 1, "valid_f1": 0.99},
        {"run_id": 1, "line_no": 50, "epoch": 3, "train_f1": 0.99},
        {"run_id": 1, "line_no": 51, "valid_f1": 0.99},
    ]
    return write_tables(
        tmp_path_factory.mktemp("logs"),
        training_runs=runs,
        metric_log=log_lines + log_lines[:2],
    )


def test_early_stop(spark, logs):
    expected = [
        (1, 6, 3, 0.62, 1),
        (2, 1, 0, 0.70, 1),
        (3, None, 2, 0.30, 0),
        (4, 2, 0, 0.80, 0),
    ]
    assert collect_sorted_tuples(selection.early_stop(spark, logs)) == expected


def test_best_epoch(spark, logs):
    expected = [
        (1, 7, 0.70, 7, 0.70),
        (2, 0, 0.70, 2, 0.40),
        (3, 2, 0.30, 2, 0.30),
        (4, 0, 0.80, 2, 0.80),
    ]
    assert (
        collect_sorted_tuples(selection.best_epoch(spark, logs).drop("monitor"))
        == expected
    )


def test_leaderboard(spark, logs):
    assert collect_sorted_tuples(
        selection.leaderboard(spark, logs).drop("experiment", "monitor")
    ) == [
        ("max", 1, 4, 0, 0.80, None),
        ("max", 2, 1, 7, 0.70, "0.01"),
        ("max", 3, 2, 0, 0.70, None),
        ("min", 1, 3, 2, 0.30, None),
    ]


def test_false_discovery_rate(spark, tmp_path):
    # (batch, label, prediction). Per-class rates: 1/3 and 0 in the first batch, 1 in the second, 2/4 and 0 overall.
    outcomes = [(0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 1, 1), (1, 2, 0)]
    outputs = [
        {
            "output_id": output_id,
            "run_id": 1,
            "task": "multiclass",
            "epoch": 0,
            "phase": "valid",
            "batch_idx": batch,
        }
        | {
            "label": label,
            "logits": [float(class_id == predicted) for class_id in range(3)],
        }
        for output_id, (batch, label, predicted) in enumerate(outcomes)
    ]
    rates_df = multiclass.false_discovery_rate(
        spark, write_tables(tmp_path, step_outputs=outputs + outputs[-1:])
    )
    assert collect_sorted_tuples(rates_df) == [
        (1, 0, "valid", 5, 3, approx(4 / 9), 0.25)
    ]


def test_scoring_summary(spark):
    scored_df = spark.createDataFrame(
        [(0.3, 0), (0.5, 0), (0.7, 1), (None, None)],
        "probability double, prediction int",
    )
    assert collect_sorted_tuples(summarize_predictions(scored_df)) == [
        (4, 3, 1, 2, 1, approx(0.5))
    ]
