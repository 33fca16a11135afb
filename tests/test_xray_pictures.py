"""Tests for decoding, preprocessing and scoring the X-ray store against reference implementations."""

from collections import defaultdict
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from fitmill.operators import pictures
from fitmill.plans.xray import store
from fitmill.plans.xray.inputs import XrayInputs, read_training_images
from fitmill.sources.tables import read_table
from fitmill.storage import Location
from fitmill.streaming.xray import folder_scoring
from tests import by_hand, made_up
from tests.by_hand import load_readable_images, targets
from tests.helpers import assert_same_rows, collect_by_key, records, read_input_rows


def expected_prediction(probability):
    return {
        "probability": probability,
        "prediction": None if probability is None else int(probability > 0.5),
    }


def test_decode_grey(spark, tables):
    expected = []
    for path, image in by_hand.decoded_store(tables).items():
        values = (
            [None] * 4
            if image is None
            else [*image.shape, by_hand.to_greyscale(image).ravel().tolist()]
        )
        expected.append(
            {"file_path": path, "readable": image is not None}
            | dict(zip(("height", "width", "channels", "grey"), values))
        )
    assert collect_by_key(store.decode_grey(spark, tables), "file_path") == {
        row["file_path"]: row for row in expected
    }


def test_image_profile(spark, tables):
    groups = defaultdict(list)
    for row in read_input_rows(tables, "xray_files"):
        image = by_hand.decoded_store(tables)[row["file_path"]]
        shape, intensities = (
            ((0, 0, 0), [])
            if image is None
            else (image.shape, np.unique(image[:, :, :3]))
        )
        groups[row["file_path"].rpartition("/")[0], *shape].append(
            (len(row["file_bytes"]), intensities)
        )
    profile = collect_by_key(
        store.image_profile(spark, tables), "folder", "height", "width", "channels"
    )
    assert profile.keys() == groups.keys()
    for key, files in groups.items():
        intensities = [
            value for _, file_intensities in files for value in file_intensities
        ]
        expected = [
            len(files),
            sum(size for size, _ in files),
            min(intensities, default=None),
            max(intensities, default=None),
        ]
        assert list(profile[key].values())[4:] == expected


def test_pixel_statistics(spark, tables):
    image_count = len(by_hand.load_training_images(tables))
    values = np.array(
        [
            by_hand.resize_plane(by_hand.to_greyscale(image)) / 255
            for image in load_readable_images(tables).values()
        ]
    )
    statistics = [values.mean(), values.std()]
    assert list(store.pixel_stats(spark, tables).first()) == approx(
        [len(values), image_count - len(values), values.size, *statistics]
    )
    assert list(store.approximate_pixel_stats(spark, tables).first()) == approx(
        [image_count, image_count, *statistics]
    )


def test_sampled_pixel_statistics_approximate_exact_values(spark, large_tables):
    exact = store.pixel_stats(spark, large_tables).first()
    sampled = store.approximate_pixel_stats(spark, large_tables, 1500).first()
    assert (sampled.images, sampled.sampled) == (
        exact.pictures + exact.unreadable,
        1500,
    )
    assert (sampled.pixel_mean, sampled.pixel_std) == approx(
        (exact.pixel_mean, exact.pixel_std), abs=0.005
    )


def test_tensor_cache_returns_image_summaries(spark, tables):
    expected = []
    for name, image in load_readable_images(tables).items():
        values = (by_hand.resize_plane(by_hand.to_greyscale(image)) / 255 - 0.5) / 0.25
        summary = {
            "mean_value": values.mean(),
            "min_value": values.min(),
            "max_value": values.max(),
        }
        expected.append(
            {"stem": name[:-4], **summary, "middle_row": values[112].tolist()}
        )
    assert_same_rows(records(store.tensor_cache(spark, tables)), expected)


def test_tensor_cache_adds_only_missing_images(spark, odd_tables, run, monkeypatch):
    images_df = read_training_images(spark, odd_tables)
    in_first_batch = F.col("image_index") < "p2"
    store.fill_tensor_cache(images_df.where(in_first_batch), run)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "write_bytes", lambda *_: 1 / 0)
        store.fill_tensor_cache(images_df, run)
    # Replace the bytes of cached images so that reprocessing them would fail the assertions below.
    modified_bytes = F.when(
        F.col("image_index").between("p0", "p2"),
        F.lit(made_up.png(made_up.random_image(99))),
    ).otherwise(F.col("file_bytes"))
    cached = collect_by_key(
        store.fill_tensor_cache(
            images_df.withColumn("file_bytes", modified_bytes), run
        ),
        "stem",
    )
    assert cached.keys() == {name[:-4] for name in load_readable_images(odd_tables)}
    for name, image in load_readable_images(odd_tables).items():
        tensor = pictures.unpack_tensor(
            cached[name[:-4]]["tensor"], cached[name[:-4]]["shape"]
        )
        assert np.allclose(
            tensor[0],
            (by_hand.resize_plane(by_hand.to_greyscale(image)) / 255 - 0.5) / 0.25,
            atol=1e-6,
        )
    assert sorted(collect_by_key(run.table("unreadable").read(), "stem")) == [
        "a empty",
        "cut",
        "text",
    ]


def test_model_input_summaries(spark, tables):
    expected = []
    for name, target in targets(tables, "train_val").items():
        if name in load_readable_images(tables):
            planes = by_hand.to_model_input(load_readable_images(tables)[name])
            summary = {
                "channel_means": planes.mean(axis=(1, 2)).tolist(),
                "middle_row": planes[0, 112].tolist(),
            }
            expected.append({"image_index": name, "target": target, **summary})
    assert_same_rows(records(store.model_inputs(spark, tables)), expected)


def test_model_inputs_writes_full_tensors(spark, odd_tables, query_run):
    summaries = collect_by_key(store.model_inputs(spark, odd_tables), "image_index")
    written = collect_by_key(
        query_run.table("inputs").read().where(pictures.is_readable()), "image_index"
    )
    assert written.keys() == summaries.keys()
    for name, row in written.items():
        expected = by_hand.to_model_input(load_readable_images(odd_tables)[name])
        assert np.allclose(
            pictures.unpack_tensor(row["tensor"], (3, 224, 224)), expected, atol=1e-5
        )


def test_model_inputs_support_custom_transforms(spark, odd_tables, run):
    inputs = XrayInputs.from_tables(spark, odd_tables)
    prepared_df = store.write_model_inputs(
        inputs.train_val(), inputs.images(), run, per_picture=lambda planes: -planes
    )
    transformed = collect_by_key(
        pictures.transform_batches(
            prepared_df,
            lambda batch: 2 * batch[:, :, None],
            ["image_index", "target"],
            7,
        ),
        "image_index",
    )
    expected_targets = targets(odd_tables, "train_val")
    assert (
        transformed.keys()
        | collect_by_key(run.table("unreadable").read(), "image_index").keys()
        == expected_targets.keys()
    )
    for name, row in transformed.items():
        assert (row["shape"], row["target"]) == (
            [3, 1, 224, 224],
            expected_targets[name],
        )
        tensor = pictures.unpack_tensor(row["tensor"], row["shape"])
        assert np.allclose(
            tensor[:, 0],
            -2 * by_hand.to_model_input(load_readable_images(odd_tables)[name]),
            atol=1e-5,
        )


def test_augmented_images_match_sampled_params(spark, tables, query_run):
    augmented = collect_by_key(store.augment(spark, tables), "file_path")
    written = collect_by_key(query_run.table("augmented").read(), "file_path")
    assert augmented.keys() == {
        f"images/{name}" for name in load_readable_images(tables)
    }
    for path, row in augmented.items():
        plane = by_hand.resize_plane(
            by_hand.to_greyscale(by_hand.decoded_store(tables)[path]) / 255
        )
        plane = by_hand.warp_plane(
            by_hand.warp_plane(
                plane[:, ::-1] if row["mirrored"] else plane, row["angle"]
            ),
            zoom=row["zoom"],
        )
        assert row["mean_value"] == approx(plane.mean())
        assert np.allclose(row["middle_row"], plane[112], atol=1e-12)
        assert np.allclose(
            pictures.unpack_tensor(written[path]["tensor"], (224, 224)),
            plane,
            atol=1e-6,
        )


def test_augmentation_params_are_uniform_independent_and_resampled_each_epoch(spark):
    files_df = spark.range(20_000).select(
        F.format_string("images/%d.png", "id").alias("file_path")
    )
    epoch_params = [
        pictures.with_augmentation_params(files_df, "file_path", epoch)
        .drop("file_path")
        .toPandas()
        for epoch in (0, 1)
    ]
    samples = np.hstack([params.to_numpy(float) for params in epoch_params])
    assert samples[:, 0].mean() == approx(0.5, abs=0.02)
    assert np.quantile(samples[:, 1], [0, 0.25, 1]) == approx([-10, -5, 10], abs=0.3)
    assert np.quantile(samples[:, 2], [0, 0.75, 1]) == approx(
        [0.9, 1.05, 1.1], abs=0.003
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(6)).max() < 0.03


def test_validation_images_are_only_resized_and_normalised(spark, odd_tables):
    images_df = read_training_images(spark, odd_tables)
    for row in records(
        store.preprocess_epoch_images(
            images_df, 0, store.CACHE_PREPROCESSING, training=False
        )
    ):
        resized = by_hand.resize_plane(
            by_hand.to_greyscale(load_readable_images(odd_tables)[row["image_index"]])
        )
        assert np.allclose(
            pictures.unpack_tensor(row["tensor"], row["shape"]),
            (resized / 255 - 0.5) / 0.25,
            atol=1e-6,
        )


def test_batch_profile_covers_each_split(spark, tables):
    profile = collect_by_key(store.batch_profile(spark, tables), "list_name")
    for list_name, row in profile.items():
        expected_targets = {
            name: target
            for name, target in targets(tables, list_name).items()
            if name in load_readable_images(tables)
        }
        ranges = [
            (planes.min(), planes.max())
            for planes in (
                by_hand.to_model_input(load_readable_images(tables)[name])
                for name in expected_targets
            )
        ]
        assert (row["shape"], row["pictures"], row["positives"]) == (
            [3, 224, 224],
            len(expected_targets),
            sum(expected_targets.values()),
        )
        assert (row["min_value"], row["max_value"]) == approx(
            (np.min(ranges), np.max(ranges))
        )


def test_batch_profile_with_multiple_batches(spark, odd_tables):
    profile = records(
        store.batch_profile(spark, odd_tables, batch_size=4).orderBy("batch_idx")
    )
    for list_name in ("train_val", "test"):
        sorted_targets = sorted(targets(odd_tables, list_name).items())
        labels = [
            target
            for name, target in sorted_targets
            if name in load_readable_images(odd_tables)
        ]
        actual, expected = [
            row for row in profile if row["list_name"] == list_name
        ], list(batched(labels, 4))
        assert len(actual) > 1 and [row["pictures"] for row in actual] == list(
            map(len, expected)
        )
        assert ([row["positives"] for row in actual] == list(map(sum, expected))) == (
            list_name == "test"
        )


def test_map_images_records_tolerated_errors_per_file(spark):
    files_df = spark.createDataFrame(
        [
            (height, made_up.png(made_up.random_image(0, height, 1)))
            for height in (1, 2)
        ],
        "side int, file_bytes binary",
    )
    scored_df = pictures.map_images(
        files_df,
        lambda image: (1 / (len(image) - 1),),
        "score double",
        tolerated=(ArithmeticError,),
    )
    assert sorted(scored_df.collect()) == [
        (1, None, "ZeroDivisionError('division by zero')"),
        (2, 1.0, None),
    ]


def test_streaming_scoring(spark, tables):
    expected = [
        {
            "file_path": path,
            "scored": probability is not None,
            **expected_prediction(probability),
        }
        for path, probability in by_hand.xray_probabilities(tables).items()
        if by_hand.has_image_extension(path)
    ]
    assert_same_rows(records(folder_scoring(spark, tables)), expected)
