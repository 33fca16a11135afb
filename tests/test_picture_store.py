"""Tests for the bucketed image store and for joining labels without shuffling image bytes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fitmill.operators.pictures import get_image_shapes
from fitmill.plans.xray import store
from fitmill.sinks import picture_store
from fitmill.sinks.picture_store import ImageStore, join_labels
from fitmill.sources.folders import read_folder
from fitmill.storage import materialise
from tests.helpers import assert_same_rows, records

IMAGE_NAME_EXPR = "id || '.png'"


def exchanged_columns(df):
    """Return the names of all columns that pass through an Exchange node in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    names = set()
    while stack:
        node = stack.pop()
        if "Exchange" in node.nodeName():
            names |= set(node.schema().fieldNames())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return names


def make_numbered_files(spark, count):
    content = F.concat(
        *(F.unhex(F.sha2(F.expr(IMAGE_NAME_EXPR), bits)) for bits in (256, 384, 512))
    ).alias("file_bytes")
    return materialise(
        spark.range(count).select(
            F.concat(F.lit("images/"), F.expr(IMAGE_NAME_EXPR)).alias("file_path"),
            content,
        )
    )


@pytest.mark.parametrize("stored_first", [True, False])
def test_non_broadcast_label_join_does_not_shuffle_images(
    salting_spark, tmp_path, stored_first
):
    files_df = make_numbered_files(salting_spark, 1000).withColumn(
        "image_index", F.substring_index("file_path", "/", -1)
    )
    if stored_first:
        ImageStore(salting_spark, f"{tmp_path}/it's a store").replace(files_df)
        files_df = ImageStore(salting_spark, f"{tmp_path}/it's a store").read()
    joined_df = join_labels(
        files_df,
        salting_spark.range(990, 1010).selectExpr(
            f"{IMAGE_NAME_EXPR} AS image_index", "id"
        ),
    )
    assert exchanged_columns(get_image_shapes(joined_df)) == {"image_index", "id"}
    assert sorted(joined_df.select("id", "file_path").collect()) == [
        (n, f"images/{n}.png") for n in range(990, 1000)
    ]
    assert not salting_spark.sql("SHOW TABLES LIKE 'fitmill*'").collect()


def test_bucketed_join_produces_same_model_inputs(spark, salting_spark, odd_tables):
    assert_same_rows(
        *(
            records(store.model_inputs(session, odd_tables))
            for session in (salting_spark, spark)
        )
    )


def test_read_folder_partitions_paths_before_reading_bytes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for index in range(40):
        (tmp_path / f"in/{index}.png").write_bytes(bytes(index))
    files_df = read_folder(spark, f"{tmp_path}/in")
    assert "file_bytes" not in exchanged_columns(get_image_shapes(files_df))
    stored_df = ImageStore(spark, f"{tmp_path}/store").replace(files_df, buckets=3)
    assert dict(stored_df.select("image_index", "file_bytes").collect()) == {
        f"{n}.png": bytes(n) for n in range(40)
    }
    assert len(stored_df.inputFiles()) == 3


def test_store_replace_is_atomic_and_writes_one_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    image_store = ImageStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        image_store.read()
    assert image_store.replace(make_numbered_files(spark, 0)).count() == 0
    monkeypatch.setattr(picture_store, "MOST_FILES", 3)
    image_store.replace(make_numbered_files(spark, 100), buckets=4)
    with pytest.raises(Exception, match="stop here"):
        image_store.replace(
            make_numbered_files(spark, 9).where(
                "assert_true(file_path < 'images/8', 'stop here') IS NULL"
            )
        )
    assert (
        image_store.read().count() == 100
        and len(list(Path(tmp_path, "version=000002").glob("*.parquet"))) == 4
    )
