"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from fitmill import execution
from fitmill.plans.evaluation import binary, multiclass
from fitmill.plans.fleet import dataset as fleet_dataset
from fitmill.plans.runs import selection
from fitmill.plans.xray import dataset as xray_dataset
from fitmill.plans.xray import store
from fitmill.sources.tables import read_table


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_when_small(spark, salting_spark, small_tables):
    assert "BroadcastHashJoin" in physical_plan(
        selection.best_epoch(spark, small_tables)
    )
    salted_plan = physical_plan(selection.best_epoch(salting_spark, small_tables))
    assert "Broadcast" not in salted_plan and re.search(
        r"SortMergeJoin \[run_id#\d+L, _block", salted_plan
    )


def test_leaderboard_applies_partial_limit_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        physical_plan(selection.leaderboard(spark, small_tables)),
    )


def test_labelling_does_not_read_image_bytes(spark, small_tables):
    plan = physical_plan(xray_dataset.class_balance(spark, small_tables))
    assert "file_bytes" not in plan and "StringStartsWith(file_path,images/)" in plan


def test_output_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(binary.rates(spark, small_tables))
    assert "EqualTo(task,binary)" in plan and "logits" not in plan


def test_count_metrics_do_not_shuffle_logits(spark, small_tables):
    post_shuffle_plan = physical_plan(
        multiclass.confusion_counts(spark, small_tables)
    ).rpartition("Exchange")[0]
    assert "logits" not in post_shuffle_plan


def test_batch_metrics_use_one_scan_and_one_shuffle(spark, small_tables):
    plan = physical_plan(
        multiclass.compute_batch_metrics(
            read_table(spark, small_tables, "step_outputs")
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_dataset_split_does_not_shuffle(spark, small_tables):
    assert "Exchange" not in physical_plan(
        fleet_dataset.split_cars(fleet_dataset.read_cars(spark, small_tables))
    )


def test_large_store_is_decoded_without_repartitioning(
    spark, small_tables, monkeypatch
):
    assert "Exchange" in physical_plan(store.decode_grey(spark, small_tables))
    monkeypatch.setattr(execution, "SPLIT_BYTES", 1)
    assert "Exchange" not in physical_plan(store.decode_grey(spark, small_tables))
