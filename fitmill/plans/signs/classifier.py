"""Train and evaluate the hand-sign classifiers."""

from dataclasses import replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.arrays import Tensors
from fitmill.defaults import SEED
from fitmill.execution import run_concurrently, repartition_if_small
from fitmill.functions.scores import argmax, softmax
from fitmill.learning.epochs import TrainingSettings
from fitmill.learning.perceptron import fit_perceptron
from fitmill.learning.sign_models import SignConvNet
from fitmill.learning.training import Training
from fitmill.operators.pixels import (
    invalid_signs,
    packed_levels,
    unsigned_levels,
    valid_signs,
)
from fitmill.operators.splits import random_split, count_by_stratum
from fitmill.plans.signs.dataset import SOURCE_SETS, ingest_images, read_sign_archives
from fitmill.sinks.models import load_model
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.tables import read_table
from fitmill.sources.weights import read_network
from fitmill.storage import materialise

# Two training configurations for the convolutional network, and the epoch count for the dense baseline.
ACCURACY_MONITOR_SETTINGS = TrainingSettings(
    max_epochs=30,
    learning_rate=0.005,
    monitor="valid_acc",
    patience=5,
    valid_share=0.25,
)
AUC_MONITOR_SETTINGS = replace(
    ACCURACY_MONITOR_SETTINGS, monitor="valid_auc", patience=3
)
DENSE_EPOCHS = 30


def validate_images(
    images: DataFrame, run: RunFolder, needed: tuple[str, ...]
) -> DataFrame:
    """Return valid train and test images and quarantine invalid ones. Raise if a ``needed`` set has no valid images."""
    filtered = repartition_if_small(
        valid_signs(images.where(F.col("source_set").isin(*SOURCE_SETS))),
        bytes_per_task=2**19,
    )
    valid_images, _ = run_concurrently(
        run.spark,
        lambda: materialise(filtered.withColumn("pixels", packed_levels("pixels"))),
        lambda: run.write("quarantine", invalid_signs(images)),
    )
    _require_source_sets(valid_images, needed)
    return valid_images


def classify_test_set(
    test: DataFrame, weights: Tensors, run: RunFolder, num_examples: int = 5
) -> DataFrame:
    """Write the predicted class for each valid image, log the accuracy and save the first few rows as examples."""
    logits = SignConvNet().logits_of("pixels", weights)
    predictions = run.write(
        "test_predictions",
        repartition_if_small(test).select(
            "image_id", "label", argmax(logits).alias("predicted")
        ),
    )
    run.write("examples", predictions.orderBy("image_id").limit(num_examples))
    return predictions.withColumn("accuracy", _log_accuracy(predictions, run))


def train_sign_network(
    images: DataFrame,
    run: RunFolder,
    settings: TrainingSettings = ACCURACY_MONITOR_SETTINGS,
    test: bool = True,
) -> DataFrame:
    """Train the convolutional classifier and return one row per epoch with train and validation sizes and metrics.

    If ``test`` is true, also evaluate the best model on the test set. Rerunning in the same run folder
    resumes from the last completed epoch.
    """
    valid_images = validate_images(
        images, run, needed=SOURCE_SETS if test else ("train",)
    )
    split_df = random_split(
        _filter_source_set(valid_images, "train"),
        "image_id",
        settings.valid_share,
        settings.seed,
        held_out="valid",
    )
    history = Training(SignConvNet(), split_df, "image_id", settings, run).fit()
    if test:
        classify_test_set(
            _filter_source_set(valid_images, "test"),
            load_model(run.spark, f"{run.path}/best").tensors,
            run,
        )
    agg_exprs = [
        F.first("n").alias("rows"),
        *(F.first(name).alias(name) for name in SignConvNet.metrics),
    ]
    return (
        history.groupBy("epoch", "is_best")
        .pivot("phase", ["train", "valid"])
        .agg(*agg_exprs)
    )


def train_dense_network(
    images: DataFrame, run: RunFolder, epochs: int = DENSE_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Train a multilayer perceptron on the full training set and return class probabilities for the test set.

    The model is saved with its input scaling, as a Spark ML pipeline in a new ``version_N`` folder.
    """
    valid_images = validate_images(images, run, needed=("train",))
    model = fit_perceptron(_filter_source_set(valid_images, "train"), epochs, seed)
    version = run.new_version()
    model.save(f"{version.path}/model")
    test_df = _filter_source_set(valid_images, "test").withColumn(
        "levels", array_to_vector(unsigned_levels("pixels"))
    )
    scored = model.transform(test_df).withColumn(
        "probabilities", vector_to_array(F.col("probability"))
    )
    return scored.select(
        "image_id", "label", argmax("probabilities").alias("predicted"), "probabilities"
    )


def run_all_stages(
    archives: DataFrame,
    run: RunFolder,
    settings: TrainingSettings = ACCURACY_MONITOR_SETTINGS,
) -> DataFrame:
    """Ingest the archives, train on the training set, and classify the test set with the best model.

    Each stage reads the previous stage's output. Every row includes the train and validation sizes and test accuracy.
    """
    images = ingest_images(archives, run)
    training_run = run / "training"
    _require_source_sets(images, SOURCE_SETS)
    epoch_row = train_sign_network(
        images.drop("file_path", "line_no"), training_run, settings, test=False
    ).first()
    logits = SignConvNet().logits_of(
        "pixels", load_model(run.spark, f"{training_run.path}/best").tensors
    )
    scored = (
        _filter_source_set(images, "test")
        .withColumn("logits", logits)
        .withColumn("probabilities", softmax("logits"))
    )
    predicted = argmax("probabilities").alias("predicted")
    predictions = run.write(
        "predictions",
        scored.select("file_path", "line_no", "label", predicted, "probabilities"),
    )
    size_columns = {
        name: F.lit(epoch_row[name]).cast("long")
        for name in ("train_rows", "valid_rows")
    }
    return predictions.withColumns(
        size_columns | {"accuracy": _log_accuracy(predictions, run)}
    )


def train_on_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with early stopping on validation accuracy (patience 5) and return one row per epoch."""
    epoch_metrics = train_sign_network(
        read_table(spark, sf_dir, "sign_images"),
        RunFolder.scratch(spark, "signs"),
        ACCURACY_MONITOR_SETTINGS,
    )
    return epoch_metrics.select(
        "epoch",
        "train_rows",
        "valid_rows",
        "train_loss",
        "train_acc",
        "valid_loss",
        "valid_acc",
        "is_best",
    )


def train_on_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with early stopping on validation AUC (patience 3) and return five validation metrics per epoch."""
    images = read_table(spark, sf_dir, "sign_images")
    has_test_set = not valid_signs(_filter_source_set(images, "test")).isEmpty()
    epoch_metrics = train_sign_network(
        images,
        RunFolder.scratch(spark, "signs"),
        AUC_MONITOR_SETTINGS,
        test=has_test_set,
    )
    validation_columns = [f"valid_{name}" for name in SignConvNet.metrics]
    return epoch_metrics.select(
        "epoch",
        "train_rows",
        "valid_rows",
        "train_loss",
        *validation_columns,
        "is_best",
    )


def stored_network_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the full test set using the stored model weights. Every row includes the overall accuracy."""
    weights = read_network(
        read_table(spark, sf_dir, "model_weights"),
        SignConvNet.network,
        SignConvNet.shapes,
    )
    run = RunFolder.scratch(spark, "signs")
    test_df = _filter_source_set(read_table(spark, sf_dir, "sign_images"), "test")
    predictions, _ = run_concurrently(
        spark,
        lambda: classify_test_set(valid_signs(test_df), weights, run),
        lambda: run.write("quarantine", invalid_signs(test_df)),
    )
    return predictions


def dense_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a dense baseline with one hidden layer and return class probabilities for each test image."""
    return train_dense_network(
        read_table(spark, sf_dir, "sign_images"), RunFolder.scratch(spark, "signs")
    )


def ingest_train_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered archives, train a new network and return class probabilities for the test images."""
    return run_all_stages(
        read_sign_archives(spark, sf_dir), RunFolder.scratch(spark, "signs")
    )


def _require_source_sets(images: DataFrame, needed: tuple[str, ...]) -> None:
    if missing := set(needed) - set(count_by_stratum(images, "source_set")):
        raise ValueError(
            f"there are no valid {' or '.join(sorted(missing))} pictures; load them first"
        )


def _log_accuracy(predictions: DataFrame, run: RunFolder) -> Column:
    (accuracy,) = predictions.agg(
        F.avg((F.col("label") == F.col("predicted")).cast("int"))
    ).first()
    run.log_values("test", [("test", "accuracy", 0, accuracy)])
    return F.lit(accuracy).cast("double")


def _filter_source_set(images: DataFrame, source_set: str) -> DataFrame:
    return images.where(F.col("source_set") == source_set).drop("source_set")
