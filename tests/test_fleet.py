"""Tests for the fleet dataset's train/test split and feature encoding."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from fitmill.plans.fleet import dataset
from tests.helpers import collect_by_key, records, read_input_rows, write_tables


def finite_values(rows, column):
    return np.array(
        [
            row[column]
            for row in rows
            if row[column] is not None and math.isfinite(row[column])
        ],
        float,
    )


def test_random_split_preserves_all_rows(spark, tables):
    cars = read_input_rows(tables, "fleet_cars")
    split_rows = collect_by_key(dataset.random_split(spark, tables), "row_no")
    assert {key: row["car_id"] for key, row in split_rows.items()} == {
        car["row_no"]: car["car_id"] for car in cars
    }
    assert sum(row["split"] == "test" for row in split_rows.values()) == math.ceil(
        len(cars) / 5
    )


def test_feature_matrix_includes_extra_numeric_column(spark, odd_tables, tmp_path):
    dataset.read_cars(spark, odd_tables).withColumn("doors", F.lit(4)).write.parquet(
        f"{tmp_path}/fleet_cars.parquet"
    )
    assert dataset.feature_matrix(spark, str(tmp_path)).first().numeric_features[
        10:
    ] == [4.0]


def test_category_encodings_are_empty_without_labels(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, fleet_cars=[{"row_no": 1}, {"row_no": 2, "target_class": ""}]
    )
    assert sorted(dataset.category_encoding(spark, tables_dir).collect()) == [
        (1, [], [], []),
        (2, [], [], []),
    ]
    assert [
        row.label_index for row in dataset.feature_matrix(spark, tables_dir).collect()
    ] == [None, None]
