"""Tests for batching, augmenting and classifying hand-sign images."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx
from fitmill.operators.splits import random_split
from fitmill.plans.signs import classifier, dataset
from fitmill.sinks.models import load_model
from fitmill.sources.tables import read_table
from tests import by_hand
from tests.helpers import collect_by_key, records, read_input_rows


def test_epoch_batches(spark, tables):
    valid_images = by_hand.valid_signs(tables)
    orders = defaultdict(list)
    for row in sorted(
        records(dataset.epoch_batches(spark, tables)), key=lambda row: row["row_index"]
    ):
        order = orders[row["source_set"], row["epoch"]]
        assert (row["row_index"], row["batch_idx"]) == (len(order), len(order) // 512)
        order.append(row["image_id"])
    assert orders.keys() == {
        (row["source_set"], epoch)
        for row in valid_images.values()
        for epoch in range(3)
    }
    for (source_set, _), order in orders.items():
        assert sorted(order) == sorted(
            key for key, row in valid_images.items() if row["source_set"] == source_set
        )
        assert (order == sorted(order)) == (source_set != "train")
    assert orders["train", 0] != orders["train", 1] != orders["train", 2]


def test_augmented_images_match_sampled_params(spark, tables):
    valid_images = by_hand.valid_signs(tables)
    augmented = collect_by_key(dataset.augment(spark, tables), "image_id")
    assert augmented.keys() == valid_images.keys()
    for key, row in augmented.items():
        plane = np.reshape(valid_images[key]["pixels"], (28, 28))
        padded = np.pad(plane[:, ::-1] if row["mirrored"] else plane, 10)
        rows, columns = (
            np.rint(positions).astype(int) + 10
            for positions in by_hand.source_positions(28, row["angle"])
        )
        assert (row["label"], row["pixels"]) == (
            valid_images[key]["label"],
            padded[rows, columns].ravel().tolist(),
        )
        assert valid_images[key]["source_set"] == "train" or (
            row["mirrored"],
            row["angle"],
        ) == (False, 0)


def test_geometry_variants(spark, tables):
    valid_rows = [
        row
        for row in read_input_rows(tables, "sign_images")
        if by_hand.has_valid_pixels(row)
    ]
    variants = collect_by_key(
        dataset.geometry_variants(spark, tables), "image_id", "variant"
    )
    assert len(variants) == 4 * len(valid_rows)
    for row in valid_rows:
        plane = np.reshape(row["pixels"], (28, 28))
        expected = {
            "mirror": plane[:, ::-1],
            "turn": by_hand.warp_plane(plane, degrees=10),
            "zoom_in": by_hand.warp_plane(plane, zoom=0.9),
            "zoom_out": by_hand.warp_plane(plane, zoom=1.1),
        }
        for variant, values in expected.items():
            assert np.allclose(
                variants[row["image_id"], variant]["pixels"], values.ravel(), atol=1e-9
            )


def test_stored_network_inference(spark, tables):
    weights = by_hand.network(tables, "sign_cnn")
    valid_images = by_hand.valid_signs(tables)
    expected = {
        key: by_hand.sign_logits(row["pixels"], weights).argmax()
        for key, row in valid_images.items()
        if row["source_set"] == "test"
    }
    accuracy = np.mean(
        [predicted == valid_images[key]["label"] for key, predicted in expected.items()]
    )
    assert sorted(classifier.stored_network_inference(spark, tables).collect()) == [
        (key, valid_images[key]["label"], expected[key], approx(accuracy))
        for key in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("query", "settings", "floor"),
    [
        (classifier.train_on_accuracy, classifier.ACCURACY_MONITOR_SETTINGS, 0.6),
        (classifier.train_on_auc, classifier.AUC_MONITOR_SETTINGS, 0.9),
    ],
    ids=["accuracy", "auc"],
)
def test_training_learns_with_early_stopping_and_saves_best_model(
    spark, large_tables, query_run, query, settings, floor
):
    images_df = read_table(spark, large_tables, "sign_images")
    valid_images = by_hand.valid_signs(large_tables)
    epochs = records(query(spark, large_tables).orderBy("epoch"))
    num_epochs, best_epoch = by_hand.simulate_early_stopping(
        [row[settings.monitor] for row in epochs],
        settings.patience,
        settings.max_epochs,
    )
    assert [(row["epoch"], row["is_best"]) for row in epochs] == [
        (epoch, epoch == best_epoch) for epoch in range(num_epochs)
    ]
    assert epochs[best_epoch][settings.monitor] >= floor

    train_ids = [
        (key,) for key, row in valid_images.items() if row["source_set"] == "train"
    ]
    assert (epochs[0]["train_rows"], epochs[0]["valid_rows"]) == (
        len(train_ids) * 3 // 4,
        math.ceil(len(train_ids) / 4),
    )
    split_df = random_split(
        spark.createDataFrame(train_ids, "image_id bigint"), "image_id", 0.25
    )
    held_out = [
        valid_images[row.image_id]
        for row in split_df.where("split = 'test'").orderBy("image_id").collect()
    ]
    weights, metadata = load_model(spark, f"{query_run.path}/best")
    saved_metrics = metadata["metrics"]["valid"]
    assert (
        saved_metrics[settings.monitor.removeprefix("valid_")]
        == epochs[best_epoch][settings.monitor]
    )
    logits = np.array([by_hand.sign_logits(row["pixels"], weights) for row in held_out])
    labels = np.array([row["label"] for row in held_out])
    assert np.mean(logits.argmax(axis=1) == labels) == approx(
        epochs[best_epoch]["valid_acc"]
    )
    probabilities = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    batches = [slice(start, start + 512) for start in range(0, len(labels), 512)]
    aucs = [
        np.mean(
            [
                by_hand.auc(probabilities[batch, label], labels[batch] == label)
                for label in set(labels[batch])
            ]
        )
        for batch in batches
    ]
    assert np.average(
        aucs, weights=[len(labels[batch]) for batch in batches]
    ) == approx(saved_metrics["auc"], abs=1e-5)

    assert (
        load_model(spark, f"{query_run.path}/last").description["epoch"]
        == num_epochs - 1
    )
    assert query_run.scalars.read().where("title = 'test'").first().reading >= 0.6
    assert query_run.table("quarantine").read().count() == images_df.count() - len(
        valid_images
    )
    assert (
        sorted(collect_by_key(query_run.table("examples").read(), "image_id"))
        == sorted(
            key for key in valid_images if valid_images[key]["source_set"] == "test"
        )[:5]
    )


@pytest.mark.parametrize("missing", ["train", "test"])
def test_training_requires_train_and_test_sets(spark, odd_tables, run, missing):
    images_df = read_table(spark, odd_tables, "sign_images").where(
        F.col("source_set") != missing
    )
    with pytest.raises(ValueError, match=f"no valid {missing} pictures"):
        classifier.train_sign_network(images_df, run)


@pytest.mark.parametrize(
    ("scale", "floor"), [("small_tables", 0.5), ("large_tables", 0.8)]
)
def test_dense_classifier_on_held_out_images(spark, request, scale, floor):
    rows = records(classifier.dense_classifier(spark, request.getfixturevalue(scale)))
    probabilities = np.array([row["probabilities"] for row in rows])
    assert probabilities.shape[1] == 25 and np.allclose(probabilities.sum(axis=1), 1)
    assert [row["predicted"] for row in rows] == probabilities.argmax(axis=1).tolist()
    assert np.mean([row["label"] == row["predicted"] for row in rows]) >= floor


def test_dense_classifier_has_no_test_set_leakage(spark, odd_tables, run):
    images_df = read_table(spark, odd_tables, "sign_images")
    relabelled_duplicates_df = images_df.where("source_set = 'test'").withColumns(
        {"image_id": F.col("image_id") + 1, "label": 24 - F.col("label")}
    )
    baseline = collect_by_key(
        classifier.train_dense_network(images_df, run / "plain", epochs=2), "image_id"
    )
    with_duplicates = collect_by_key(
        classifier.train_dense_network(
            images_df.union(relabelled_duplicates_df), run / "doubled", epochs=2
        ),
        "image_id",
    )
    for key, row in baseline.items():
        assert (
            row["probabilities"]
            == with_duplicates[key]["probabilities"]
            == with_duplicates[key + 1]["probabilities"]
        )
    scaler, network = PipelineModel.load(f"{run.path}/plain/version_0/model").stages
    assert (len(scaler.std), network.getLayers()) == (784, [784, 100, 25])


def test_pipeline_loads_archives_trains_and_classifies(spark, small_tables, run):
    archives_df = dataset.read_sign_archives(spark, small_tables)
    settings = replace(classifier.ACCURACY_MONITOR_SETTINGS, max_epochs=2)
    scored = collect_by_key(
        classifier.run_all_stages(archives_df, run, settings), "file_path", "line_no"
    )
    images = collect_by_key(run.table("pictures").read(), "file_path", "line_no")
    assert scored.keys() == {
        key for key, image in images.items() if image["source_set"] == "test"
    }
    weights = load_model(spark, f"{run.path}/training/best").tensors
    train_val_count = len(images) - len(scored)
    accuracy = np.mean([row["label"] == row["predicted"] for row in scored.values()])
    for key, row in scored.items():
        exp_logits = np.exp(by_hand.sign_logits(images[key]["pixels"], weights))
        assert row["probabilities"] == approx(exp_logits / exp_logits.sum(), abs=1e-6)
        assert (row["train_rows"], row["valid_rows"]) == (
            train_val_count * 3 // 4,
            math.ceil(train_val_count / 4),
        )
        assert row["accuracy"] == approx(accuracy)
    with pytest.raises(ValueError, match="no valid test pictures"):
        classifier.run_all_stages(
            archives_df.where(~F.col("file_path").contains("test")), run / "untested"
        )
