"""Test helpers for comparing results and building small tables."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect a DataFrame's rows into a dict by key, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def read_input_rows(folder, table):
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder, **tables):
    """Write lists of dicts as input tables, filling missing columns with null. Requires an active Spark session."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, sql):
    """Run DuckDB SQL against the input tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{folder}/{name}.parquet')"
                )
        return connection.sql(sql).to_arrow_table()


def is_close(actual, expected, tolerance=1e-9):
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any order, pairing rows by their non-float, non-list values."""

    def sort_key(row):
        return [
            str(value) for value in row.values() if not isinstance(value, (float, list))
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), (actual_row, expected_row)


def assert_matches_sql(spark, folder, query, sql):
    assert_same_rows(records(query(spark, folder)), run_sql(folder, sql).to_pylist())


def read_csv_lines(table):
    """Return the header and records of a CSV table in file order."""
    (folder,) = table.paths()
    files = [
        list(csv.reader(file.read_bytes().decode().splitlines(True)))
        for file in sorted(Path(folder).glob("*.csv"))
    ]
    return [files[0][0], *(line for file in files for line in file[1:])]
