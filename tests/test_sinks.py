"""Tests for output tables, run folders, saved models and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill import storage
from fitmill.sinks.entry_log import EntryLog
from fitmill.sinks.models import load_model, save_model
from fitmill.sinks.tables import KEY_BUCKET, KeyedTable, VersionedTable
from tests.helpers import collect_by_key


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_deduplicates_entries_and_replace_drops_them(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for start, entry in ((0, "a"), (10, "b"), (20, "a"), (30, None)):
        table.append(spark.range(start, start + 1), entry)
    assert ids(VersionedTable(spark, str(tmp_path)).read()) == [10, 20, 30]
    table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stop here"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "stop here").isNull())
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(table.read().where("id > 0"))) == ids(table.read()) == [1]


def test_empty_partitioned_table_preserves_columns(spark, run):
    assert run.write(
        "none", spark.range(0).select("id", F.lit("a").alias("part")), ["part"]
    ).columns == ["id", "part"]


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_id in range(4):
        table.merge(spark.range(batch_id, 4).withColumn("delivery", F.lit(batch_id)))
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3}
    assert len(VersionedTable(spark, str(tmp_path)).paths()) == 2


def test_compaction_does_not_rewrite_higher_tiers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    expected = {}
    layouts = []
    for batch_id in range(9):
        table.merge(
            spark.range(batch_id, batch_id + 3, numPartitions=1).withColumn(
                "delivery", F.lit(batch_id)
            )
        )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        layouts.append(VersionedTable(spark, str(tmp_path)).paths())
        assert dict(table.read().collect()) == expected
    assert [len(paths) for paths in layouts] == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert len({paths[-1] for paths in layouts[2:8]}) == 1


@pytest.mark.parametrize("session", ["spark", "salting_spark"])
def test_read_for_prunes_buckets_by_batch_keys(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    table = KeyedTable(
        spark, str(tmp_path), ["run", "id"], precedence="line", compact_after=1
    )
    for line in (2, 1):
        table.merge(
            spark.range(1000).select(
                "id", (F.col("id") % 500).alias("run"), F.lit(line).alias("line")
            )
        )
    updates_df = spark.createDataFrame([(7, 7, 3)], "id long, run long, line int")
    result_df = table.read_for(table.merge(updates_df))
    assert sorted(map(tuple, result_df.collect())) == [(7, 7, 3), (7, 507, 2)]
    assert (
        f"EqualTo({KEY_BUCKET},"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert table.read_for(table.merge(updates_df.limit(0))).count() == 0


def test_log_keeps_latest_committed_attempt_per_entry(spark, tmp_path):
    log = EntryLog(spark, str(tmp_path))
    assert not log.exists()
    for start, entry in ((0, "epoch 1"), (10, "../x=1 é"), (20, "epoch 1")):
        assert ids(log.append(spark.range(start, start + 1), entry)) == [start]
    with pytest.raises(Exception, match="stop here"):
        log.append(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "stop here").isNull()),
            "epoch 1",
        )
    assert ids(EntryLog(spark, str(tmp_path)).read()) == [10, 20]
    log.append(spark.range(30, 31).withColumn("more", F.lit(1)), "epoch 1")
    assert sorted(log.read().collect()) == [(10, None), (30, 1)]


def test_append_filesystem_calls_do_not_grow_with_log_size(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_init = storage.Location.__init__

    class FileSystemSpy:
        def __init__(self, filesystem):
            self.files = filesystem

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.files, name)

    def init_with_spy(location, *args):
        original_init(location, *args)
        location._files = FileSystemSpy(location._files)

    monkeypatch.setattr(storage.Location, "__init__", init_with_spy)
    EntryLog(spark, str(tmp_path)).append(spark.range(1, numPartitions=1), "first")
    first_append_calls, (entry_dir,) = list(calls), tmp_path.glob("*-*")
    for index in range(998):
        shutil.copytree(entry_dir, tmp_path / f"{index}-000000")
        (tmp_path / f"_finished/{index}-000000").touch()
    EntryLog(spark, str(tmp_path)).append(spark.range(1, numPartitions=1), "thousandth")
    assert calls == first_append_calls * 2 and not any(
        "list" in name or "glob" in name for name in calls
    )
    assert len(EntryLog(spark, str(tmp_path)).paths()) == 1000


def test_log_settings_masks_secrets(run):
    # Dummy credential, used only for this test.
    run.log_settings({"ACCESS_KEY": "made-up-credential", "epochs": 3})
    settings = collect_by_key(run.table("settings", "csv").read(), "param")
    assert {name: row["setting"] for name, row in settings.items()} == {
        "ACCESS_KEY": "made****tial",
        "epochs": "3",
    }


def test_load_model_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for version in (1, 2):
        save_model(
            spark,
            str(tmp_path),
            {"layer.weight": np.full((2, 3), version)},
            {"classes": ["é", version]},
        )
    tensors, metadata = load_model(spark, str(tmp_path))
    assert (tensors["layer.weight"].tolist(), metadata) == (
        [[2] * 3] * 2,
        {"classes": ["é", 2]},
    )


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    scratch_dir = storage.create_scratch_folder(spark, "test")
    with storage.passing_folder(spark, "test") as temp_dir:
        assert ids(storage.materialise(spark.range(2), temp_dir)) == [0, 1]
    assert Path(temp_dir).parent == Path(scratch_dir).parent
    assert (
        storage.Location(spark, scratch_dir).exists()
        and not storage.Location(spark, temp_dir).exists()
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        storage.get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
