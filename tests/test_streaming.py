"""Streaming jobs produce the same result regardless of arrival order, stops and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitmill.execution import estimate_input_bytes
from fitmill.plans.xray.inputs import read_training_images
from fitmill.sinks.tables import KeyedTable, VersionedTable
from fitmill.sources.tables import read_table
from fitmill.streaming import outputs, sql, tracker, xray
from fitmill.streaming.feeds import read_parquet_stream, replay_table
from fitmill.streaming.live import LiveTable, foreach_batch_writer
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    records,
    run_sql,
    read_input_rows,
)


def split_in_random_halves(folder, table):
    """Shuffle a table's rows and split them into two halves."""
    rows = pq.read_table(f"{folder}/{table}.parquet")
    shuffled = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    return shuffled[: len(rows) // 2], shuffled[len(rows) // 2 :]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (outputs.track_epoch_metrics, "step_outputs", sql.EPOCH_METRICS),
        (outputs.track_hourly_scoring, "step_outputs", sql.HOURLY_SCORING),
        (tracker.track_latest_readings, "scalar_reports", sql.LATEST_READINGS),
        (tracker.track_series, "scalar_reports", sql.SERIES_OVERVIEW),
        (tracker.track_early_stops, "metric_log", sql.F1_EARLY_STOP),
        (xray.track_labels, "xray_entries", sql.LABEL_TABLE),
    ],
    ids=[
        "epoch metrics",
        "hourly scoring",
        "latest readings",
        "series",
        "early stops",
        "labels",
    ],
)
def test_retry_of_merged_but_uncommitted_batch_is_idempotent(
    spark, odd_tables, inbox, run, monkeypatch, job, table, expected
):
    static_inputs = (
        [read_training_images(spark, odd_tables)] if job is xray.track_labels else []
    )

    def catch_up():
        return job(
            read_parquet_stream(spark, str(inbox), table), *static_inputs, run.path
        ).catch_up()

    first_half, second_half = split_in_random_halves(odd_tables, table)
    pq.write_table(first_half, inbox / "1.parquet")
    assert catch_up().count() > 0
    pq.write_table(second_half, inbox / "2.parquet")
    original_merge = KeyedTable.merge
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(KeyedTable, "merge", lambda *args: (original_merge(*args), 1 / 0))
        catch_up()
    pq.write_table(first_half, inbox / "1 again.parquet")
    assert_same_rows(records(catch_up()), run_sql(odd_tables, expected).to_pylist())
    if job is tracker.track_latest_readings:
        history = collect_by_key(
            VersionedTable(spark, f"{run.path}/history").read(), "report_id"
        )
        assert history.keys() == {
            row["report_id"] for row in read_input_rows(odd_tables, table)
        }


@pytest.mark.parametrize(("allowed_share", "expected"), [(1, 3), (0.21, 5)])
def test_replay_emits_all_rows_in_arrival_order(
    spark, odd_tables, run, allowed_share, expected
):
    reports_df = read_table(spark, odd_tables, "scalar_reports")
    batches = []
    max_batch_bytes = int(allowed_share * estimate_input_bytes(reports_df))
    stream_df = replay_table(
        spark,
        odd_tables,
        "scalar_reports",
        bytes_per_file=1000,
        bytes_per_delivery=max_batch_bytes,
    )
    writer = foreach_batch_writer(
        stream_df,
        run.path,
        lambda batch_df, _: batches.append(
            sorted(row.received_at for row in batch_df.collect())
        ),
    )
    LiveTable(writer, lambda: reports_df).catch_up()
    assert len(batches) == expected
    assert sum(batches, []) == sorted(row.received_at for row in reports_df.collect())
