"""Streaming scoring and labelling of X-ray images as files and metadata arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.paths import has_image_extension
from fitmill.learning.xray_models import XrayModel
from fitmill.operators.labels import (
    get_first_findings,
    select_training_images,
    with_target,
)
from fitmill.operators.picture_formats import apply_to_any_format
from fitmill.operators.pictures import is_readable
from fitmill.sinks.entry_log import EntryLog
from fitmill.sinks.tables import KeyedTable
from fitmill.sources.tables import read_table
from fitmill.storage import materialise, passing_folder, create_scratch_folder
from fitmill.streaming.feeds import replay_table
from fitmill.streaming.live import LiveTable, foreach_batch_writer

SCORE_TYPES = {
    "file_path": "string",
    "scored": "boolean",
    "probability": "double",
    "prediction": "int",
    "error": "string",
}


def score_image_stream(files: DataFrame, model: XrayModel, folder: str) -> LiveTable:
    """Append one result per incoming image to ``<folder>/scores/results``, setting ``error`` on failure.

    PNG, BMP, JPEG and TIFF are detected from the file contents. Each micro-batch is a log entry keyed by batch ID,
    so a batch replayed after a restart overwrites its own entry, and write cost does not grow with stream history.
    """
    spark = files.sparkSession
    scores_folder = f"{folder}/scores"
    results = EntryLog(spark, f"{scores_folder}/results")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_folder(spark, "delivery") as temp_folder:
            scored_df = apply_to_any_format(
                batch_df, model.score, temp_folder
            ).withColumn("scored", is_readable())
            results.append(scored_df.select(*SCORE_TYPES), f"delivery {batch_id}")

    images = files.where(has_image_extension("file_path")).select(
        "file_path", "file_bytes"
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in SCORE_TYPES.items())
    return LiveTable(
        foreach_batch_writer(images, scores_folder, score_batch),
        lambda: spark.read.schema(schema).parquet(*results.paths()),
    )


def track_labels(entries: DataFrame, images: DataFrame, folder: str) -> LiveTable:
    """Maintain each image's label from the entry with the lowest ``line_no``, regardless of arrival order."""
    # Bitwise NOT reverses the line number ordering, and inside a struct null sorts below every other value.
    precedence = F.struct(F.bitwise_not("line_no"))
    labels = KeyedTable(
        entries.sparkSession, f"{folder}/labels", ["image_index"], precedence=precedence
    )
    image_keys_df = materialise(images.select("image_index"))
    if not labels.exists():
        null_columns = {
            "line_no": F.lit(None).cast("long"),
            "finding_labels": F.lit(None).cast("string"),
        }
        labels.merge(with_target(image_keys_df.withColumns(null_columns)))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        labels.merge(
            with_target(get_first_findings(batch_df).join(image_keys_df, "image_index"))
        )

    return LiveTable(foreach_batch_writer(entries, folder, upsert_batch), labels.read)


def folder_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all files and return one scoring result per image, across all folders in the store."""
    model = XrayModel.from_table(read_table(spark, sf_dir, "model_weights"))
    files = replay_table(spark, sf_dir, "xray_files", bytes_per_file=64 * 2**10)
    return (
        score_image_stream(files, model, create_scratch_folder(spark, "stream"))
        .catch_up()
        .drop("error")
    )


def label_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all metadata entries and return the label of each training image."""
    entries = replay_table(spark, sf_dir, "xray_entries")
    images = select_training_images(read_table(spark, sf_dir, "xray_files"))
    return track_labels(
        entries, images, create_scratch_folder(spark, "stream")
    ).catch_up()
