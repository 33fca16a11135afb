"""Ingest fleet files, split them into train and test sets, and encode their features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.defaults import SEED
from fitmill.execution import run_concurrently, create_small_dataframe
from fitmill.operators import splits
from fitmill.operators.encoding import (
    FeatureColumns,
    category_counts,
    class_vocabulary,
    label_index,
    with_history_codes,
)
from fitmill.operators.profile import split_sizes
from fitmill.sinks.loads import LoadedTable
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.fleet_deliveries import parse_csv_deliveries
from fitmill.sources.tables import read_table
from fitmill.storage import create_scratch_folder

# Column roles in the fleet table. All other columns are numeric features.
KEY = "row_no"
TARGET = "target_class"
CATEGORICAL_COLUMNS = ("model", "car_type", "fuel_type")
NON_FEATURE_COLUMNS = (KEY, "car_id", "target_reg", TARGET)
TEST_FRACTION = 0.2


def read_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fleet table, keeping any extra columns, which are treated as numeric features."""
    return read_table(spark, sf_dir, "fleet_cars", keep_extra=True)


def get_feature_columns(cars: DataFrame) -> FeatureColumns:
    """Return the feature columns: all columns except the keys, the targets and ``split``."""
    return FeatureColumns.of(cars, CATEGORICAL_COLUMNS, (*NON_FEATURE_COLUMNS, "split"))


def is_labelled() -> Column:
    """Return a predicate matching rows with a non-null, non-empty target class."""
    return F.col(TARGET).isNotNull() & (F.col(TARGET) != "")


def load_fleet_files(files: DataFrame, path: str) -> LoadedTable:
    """Load CSV files into the typed table at ``path``. Reloading a file replaces its rows."""
    table = LoadedTable(files.sparkSession, path, "file_path")
    table.load(files, parse_csv_deliveries(files))
    return table


def split_cars(
    cars: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``test_fraction`` of the rows (rounded up), otherwise 'train'."""
    return splits.random_split(cars, KEY, test_fraction, seed)


def log_split(split_df: DataFrame, run: RunFolder) -> DataFrame:
    """Log the split summary and test rows so the evaluation can be reproduced, and return the summary."""
    features = get_feature_columns(split_df)
    summary = split_sizes(split_df).withColumns(
        {
            "feature_count": F.lit(len(features.names)),
            "numeric_count": F.lit(len(features.numeric)),
        }
    )
    test_df = split_df.where(F.col("split") == "test").drop("split")
    logged_summary, _ = run_concurrently(
        run.spark,
        lambda: run.log_table("split_summary", summary),
        lambda: run.log_table("test_rows", test_df),
    )
    return logged_summary


def build_feature_matrix(cars: DataFrame, run: RunFolder) -> DataFrame:
    """Return each car's categorical features, numeric vector and label index, and save the index-to-name vocabulary."""
    features = get_feature_columns(cars)
    classes = class_vocabulary(cars, TARGET)
    names_by_kind = {
        "categorical": features.categorical,
        "numeric": features.numeric,
        "class": classes,
    }
    vocabulary = [
        (kind, index, name)
        for kind, names in names_by_kind.items()
        for index, name in enumerate(names)
    ]
    run.write(
        "vocabulary",
        create_small_dataframe(
            run.spark, vocabulary, "kind string, position int, name string"
        ),
    )
    return features.cleaned(cars).select(
        KEY,
        *CATEGORICAL_COLUMNS,
        "numeric_features",
        label_index(TARGET, classes).alias("label_index"),
    )


def encode_categories(cars: DataFrame, run: RunFolder) -> DataFrame:
    """Target-encode categorical columns using only preceding rows, and save the total counts for encoding new data."""
    classes = class_vocabulary(cars, TARGET)
    cleaned = get_feature_columns(cars).cleaned(cars)
    indexed = cleaned.select(
        KEY, *CATEGORICAL_COLUMNS, label_index(TARGET, classes).alias("label_index")
    )
    _, encoded = run_concurrently(
        run.spark,
        lambda: run.write(
            "category_counts",
            category_counts(indexed, CATEGORICAL_COLUMNS, len(classes)),
        ),
        lambda: with_history_codes(indexed, CATEGORICAL_COLUMNS, len(classes), [KEY]),
    )
    return encoded.select(KEY, *(f"{name}_code" for name in CATEGORICAL_COLUMNS))


def csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered fleet files and return one row per record or rejected file, with its status."""
    files = read_table(spark, sf_dir, "delivered_files").where(
        F.col("file_path").startswith("fleet/")
    )
    return load_fleet_files(files, create_scratch_folder(spark, "fleet")).all_rows()


def random_split(
    spark: SparkSession,
    sf_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible train/test split and write the full rows, partitioned by ``split``."""
    split_df = split_cars(read_cars(spark, sf_dir), test_fraction, seed)
    return (
        RunFolder.scratch(spark, "fleet")
        .write("splits", split_df, ["split"])
        .select(KEY, "car_id", "split")
    )


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, fraction of rows and feature counts for the train and test splits."""
    return log_split(
        split_cars(read_cars(spark, sf_dir)), RunFolder.scratch(spark, "fleet")
    )


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model input for each car: categorical strings, a numeric feature vector and the label index."""
    return build_feature_matrix(
        read_cars(spark, sf_dir), RunFolder.scratch(spark, "fleet")
    )


def category_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode model, car type and fuel type, excluding each row's own label to avoid target leakage."""
    return encode_categories(
        read_cars(spark, sf_dir), RunFolder.scratch(spark, "fleet")
    )
