"""Building, validating and splitting the labelled X-ray tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.defaults import BATCH_SIZE, SEED
from fitmill.execution import collect_at_most, run_concurrently, create_small_dataframe
from fitmill.imaging.geometry import ImagePreprocessor
from fitmill.operators import labels, pictures, splits
from fitmill.operators.picture_formats import ensure_decodable
from fitmill.plans.xray.inputs import DATASET_COLUMNS, TRAINING_FOLDER, XrayInputs
from fitmill.plans.xray.store import preprocess_epoch_images
from fitmill.sinks.run_folder import RunFolder
from fitmill.sinks.tables import CSV_OPTIONS
from fitmill.sources.tables import read_table
from fitmill.sources.xray_metadata import read_xray_entries_csv
from fitmill.storage import materialise

DATASET_FIELDS = "image_index string, finding_label string, target int"
VALID_FRACTION = 0.2
QUICK_SAMPLE_SIZE = 640


def load_metadata(path: str, run: RunFolder) -> DataFrame:
    """Load metadata CSV files into the typed ``entries`` table used by ``XrayInputs``."""
    return run.write("entries", read_xray_entries_csv(run.spark, path))


def build_dataset(inputs: XrayInputs, run: RunFolder) -> DataFrame:
    """Write the CSV tables ``train_val`` and ``test``, sorted by image name, and a ``dataset_report``.

    Returns the rows of both tables. A rerun replaces them.
    """
    dataset = materialise(inputs.dataset())

    def write_split(name: str) -> None:
        run.write_csv(
            name,
            dataset.where(F.col("list_name") == name)
            .select(*DATASET_COLUMNS)
            .orderBy("image_index"),
        )

    report = dataset.groupBy("list_name").agg(
        F.count("*").alias("images"), *labels.class_counts()
    )
    run_concurrently(
        run.spark,
        lambda: run.write("dataset_report", report),
        *(partial(write_split, name) for name in labels.LIST_NAMES),
    )
    return dataset


def read_prepared(run: RunFolder, list_name: str) -> DataFrame:
    """Read a CSV table written by ``build_dataset``, failing on records that do not match the schema."""
    paths = run.table(list_name, "csv").paths()
    if not paths:
        raise FileNotFoundError(
            f"{run.path} has no table {list_name}; build the dataset first"
        )
    return read_prepared_csv(run.spark, paths)


def read_prepared_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read labelled image records from CSV files in the format written by ``build_dataset``."""
    return (
        spark.read.schema(DATASET_FIELDS)
        .options(mode="FAILFAST", **CSV_OPTIONS)
        .csv(paths)
    )


def set_up_training(
    train_val: DataFrame,
    images: DataFrame,
    run: RunFolder,
    valid_fraction: float = VALID_FRACTION,
    seed: int = SEED,
    size: int = 224,
) -> DataFrame:
    """Split the prepared table and compute class counts, class weight and pixel statistics per split.

    Writes ``splits``, the ``unreadable`` images, the train split's ``normalisation`` and a
    ``batch_report``. The test split is a copy of the validation split.
    """
    split_df = splits.stratified_split(
        train_val, "image_index", "target", valid_fraction, seed
    )
    moments = pictures.compute_pixel_moments(
        ensure_decodable(images.select("image_index", "file_bytes")),
        ImagePreprocessor(size),
    )
    image_stats = splits.with_split_copy(
        materialise(split_df.join(moments, "image_index")), "valid", "test"
    )

    unreadable = image_stats.where(~pictures.is_readable()).select(
        "split", "image_index", "error"
    )
    summary, *_ = run_concurrently(
        run.spark,
        lambda: run.write("split_summary", _summarize_splits(image_stats)),
        lambda: run.write(
            "splits", image_stats.select(*DATASET_COLUMNS, "split"), ["split"]
        ),
        lambda: run.write("unreadable", unreadable),
    )

    is_train = F.col("split") == "train"
    normalisation = summary.where(is_train).select(
        "pos_weight", "pixel_mean", "pixel_std"
    )
    _, mean, std = normalisation.first()
    train_names = (
        image_stats.where(is_train & pictures.is_readable())
        .select("image_index")
        .orderBy("image_index")
    )
    batch = _filter_by_names(images, [name for (name,) in train_names.take(BATCH_SIZE)])
    report = _build_batch_report(
        batch, ImagePreprocessor(size, mean=mean or 0.0, std=std or 1.0), seed
    )
    run_concurrently(
        run.spark,
        lambda: run.write("normalisation", normalisation),
        lambda: run.write("batch_report", report),
    )
    return summary


def make_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the labelled train/validation and test tables from the images, metadata and split lists."""
    return build_dataset(
        XrayInputs.from_tables(spark, sf_dir), RunFolder.scratch(spark, "xray")
    )


def data_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class counts, class weight and pixel statistics for the train, validation and test splits."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    run = RunFolder.scratch(spark, "xray")
    build_dataset(inputs, run)
    return set_up_training(read_prepared(run, "train_val"), inputs.images(), run)


def key_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each trimmed key in each of the two split lists."""
    return labels.count_split_keys(read_table(spark, sf_dir, "xray_lists"))


def first_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's first metadata entry, which sets its label, and the number of conflicting entries."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    # Inner join on a unique key. A semi join would be pushed below the aggregation that mitigates skew.
    return labels.count_entry_conflicts(inputs.entries).join(
        inputs.images().select("image_index"), "image_index"
    )


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count image names by source membership, showing what the dataset build would drop, default or duplicate."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    return labels.reconcile_sources(inputs.images(), inputs.entries, inputs.lists)


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count negative and positive images per split list and overall, with the class weight that balances them."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    return labels.compute_class_balance(inputs.labelled(), inputs.lists)


def explore_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each class in the training table, with the finding and shape of its first image."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    class_summary = (
        inputs.train_val()
        .groupBy("target")
        .agg(
            F.count("*").alias("images"),
            F.min("image_index").alias("first_image"),
            F.min_by("finding_label", "image_index").alias("finding_label"),
        )
    )
    class_rows = collect_at_most(class_summary, 2, "targets")
    shapes = pictures.get_image_shapes(
        ensure_decodable(
            _filter_by_names(inputs.images(), [row.first_image for row in class_rows])
        )
    )
    joined = create_small_dataframe(
        spark, class_rows, class_summary.schema.toDDL()
    ).join(shapes, F.col("first_image") == F.col("image_index"))
    return joined.select(*class_summary.columns, "height", "width", "channels")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write stratified train and validation splits of exact size to separate partitions."""
    train_val = materialise(
        XrayInputs.from_tables(spark, sf_dir)
        .train_val()
        .select("image_index", "target")
    )
    split_df = splits.stratified_split(
        train_val, "image_index", "target", VALID_FRACTION
    )
    return RunFolder.scratch(spark, "xray").write("splits", split_df, ["split"])


def stratified_subsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample small train, validation and test sets for a quick experiment; other images are marked 'unused'."""
    train_val = materialise(
        XrayInputs.from_tables(spark, sf_dir)
        .train_val()
        .select("image_index", "target")
    )
    return splits.stratified_subsample(
        train_val, "image_index", "target", QUICK_SAMPLE_SIZE, VALID_FRACTION
    )


def _summarize_splits(image_stats: DataFrame) -> DataFrame:
    readable_count = F.count_if(pictures.is_readable()).alias("readable")
    summary = image_stats.groupBy("split").agg(
        *labels.class_counts(), readable_count, *pictures.pooled_pixel_statistics()
    )
    return (
        create_small_dataframe(
            image_stats.sparkSession,
            [("train",), ("valid",), ("test",)],
            "split string",
        )
        .join(summary, "split", "left")
        .fillna(0, ["negatives", "positives", "readable"])
        .withColumn("pos_weight", labels.positive_weight())
        .select(
            "split",
            "negatives",
            "positives",
            "pos_weight",
            "readable",
            "pixel_mean",
            "pixel_std",
        )
    )


def _filter_by_names(images: DataFrame, names: list[str]) -> DataFrame:
    """Select a few images by name. Unlike a join, the filter is pushed down so the scan skips the rest of the store."""
    return images.where(
        F.col("file_path").isin([f"{TRAINING_FOLDER}/{name}" for name in names])
    )


def _build_batch_report(
    batch: DataFrame, preprocessor: ImagePreprocessor, seed: int
) -> DataFrame:
    preprocessed = preprocess_epoch_images(
        batch, 0, preprocessor, seed=seed, with_tensor=False
    )
    return preprocessed.groupBy("shape").agg(
        F.count("*").alias("pictures"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
