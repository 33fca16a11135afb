"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from fitmill.functions import durations, paths, scores, text
from fitmill.plans.runs.logs import duration_texts


def apply_to_values(spark, function, data_type, values):
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (paths.folder, {"a/b/c.png": "a/b", "c.png": "", "/c": "", "a/": "a"}),
        (paths.stem, {"a.b/c.d.png": "c.d", "a.b/plain": "plain", ".png": ""}),
        (paths.extension, {"a/b.TIFF": "tiff", "a.b/plain": None}),
        (
            lambda path: paths.is_direct_child(path, "a"),
            {"a/b": True, "a/b/c": False, "ab/c": False, "b/a/c": False},
        ),
        (text.strip, {"\t a b\r\xa0": "a b", "\x1fa": "\x1fa"}),
        # Fake secrets, for tests only.
        (
            text.mask,
            {"abcdefghi": "abcd****fghi", "abcdefgh": "****", "": "", None: None},
        ),
        (
            lambda value: durations.format_duration(durations.parse_seconds(value)),
            {"8.6": "0:00:08", "3661": "1:01:01", "x": "0:00:00"},
        ),
        (
            lambda value: durations.duration_words(durations.parse_seconds(value)),
            {
                "8.64": "8.6 s",
                "60": "1 min 0.0 s",
                "3601": "1 h 0 min 1.0 s",
                None: "0.0 s",
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_to_values(spark, function, "string", cases) == list(cases.values())


def test_format_percent_rounds_half_up(spark):
    percentages = apply_to_values(
        spark,
        lambda pair: text.format_percent(pair[0], pair[1]),
        "array<bigint>",
        [[1, 5], [1, 800], [2, 3], [7, 7], [0, 3]],
    )
    assert percentages == ["20.00%", "0.13%", "66.67%", "100.00%", "0.00%"]


def test_extreme_logits_do_not_overflow(spark):
    logits = [[1000.0, 1000.0], [-3e38, 3e38], [5.0]]
    assert apply_to_values(spark, scores.softmax, "array<float>", logits) == [
        [0.5, 0.5],
        [0.0, 1.0],
        [1.0],
    ]
    assert apply_to_values(spark, scores.argmax, "array<float>", logits) == [0, 1, 0]
    assert apply_to_values(
        spark,
        lambda column: scores.cross_entropy(column, F.lit(0)),
        "array<float>",
        logits,
    ) == approx([math.log(2), 6e38, 0])
    assert apply_to_values(spark, scores.sigmoid, "float", [-900.0, 0.0, 900.0]) == [
        0,
        0.5,
        1,
    ]
    assert apply_to_values(
        spark, scores.softplus, "float", [-900.0, 0.0, 900.0]
    ) == approx([0, math.log(2), 900])


def test_rounded_seconds_carry_into_minutes_and_hours(spark):
    formatted = apply_to_values(
        spark, durations.duration_words, "double", [8.6, 59.94, 59.99, 3599.97, 3661.25]
    )
    assert formatted == [
        "8.6 s",
        "59.9 s",
        "1 min 0.0 s",
        "1 h 0 min 0.0 s",
        "1 h 1 min 1.3 s",
    ]


def test_duration_text_matches_total_seconds(spark, tables):
    for row in duration_texts(spark, tables).collect():
        tokens = row.duration_text.split()
        seconds = [
            float(value) * {"h": 3600, "min": 60, "s": 1}[unit]
            for value, unit in zip(tokens[::2], tokens[1::2])
        ]
        assert sum(seconds) == approx(row.total_seconds, abs=0.0501)
