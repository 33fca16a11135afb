"""Ingestion, validation, batching and augmentation of hand-sign images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.execution import repartition_if_small
from fitmill.functions.paths import file_name
from fitmill.operators import batches, pixels
from fitmill.operators.ranks import range_block, with_row_index
from fitmill.sinks.loads import LoadedTable
from fitmill.sinks.run_folder import RunFolder
from fitmill.sinks.tables import VERSION
from fitmill.sources.sign_archives import parse_sign_archives
from fitmill.sources.tables import read_table
from fitmill.storage import materialise, create_scratch_folder

SOURCE_SETS = ("train", "test")


def load_sign_archives(archives: DataFrame, path: str) -> LoadedTable:
    """Incrementally load zip archives into the image table at ``path``, skipping those already loaded."""
    table = LoadedTable(archives.sparkSession, path, "file_path")
    new_archives = table.not_loaded(archives)
    table.load(new_archives, parse_sign_archives(new_archives))
    return table


def ingest_images(archives: DataFrame, run: RunFolder) -> DataFrame:
    """Load new archives and write all valid records to the ``pictures`` table used for training.

    An archive's file name must contain either the word 'train' or the word 'test' (case-insensitive). Records from
    other archives go to ``quarantine``, along with invalid records and archives. Test images get odd ids and train
    images even ids, ordered by load version, file and line, so a later load never changes an existing id.
    """
    table = load_sign_archives(archives, f"{run.path}/loaded")
    name_tokens = F.regexp_extract_all(
        F.lower(file_name("file_path")), F.lit(r"\p{L}+"), 0
    )
    matches = F.array_intersect(name_tokens, F.lit(list(SOURCE_SETS)))
    records = table.accepted_by_load().withColumn(
        "source_set", F.when(F.size(matches) == 1, F.get(matches, 0))
    )
    unmatched = records.where(F.col("source_set").isNull()).select(
        "file_path", "line_no"
    )
    unmatched = unmatched.withColumn(
        "reason", F.lit("the archive's name does not say whether it is train or test")
    )
    run.write(
        "quarantine", table.quarantined().select(unmatched.columns).union(unmatched)
    )

    valid = records.dropna(subset="source_set")
    sort_key = F.struct(VERSION, "file_path", "line_no")
    indexed = with_row_index(
        valid, ["source_set"], [sort_key], range_block(valid, sort_key)
    )
    image_id = 2 * F.col("row_index") + (F.col("source_set") == "test").cast("int")
    columns = (
        image_id.alias("image_id"),
        "source_set",
        "label",
        F.col("pixels").cast("array<smallint>"),
    )
    return run.write("pictures", indexed.select(*columns, "file_path", "line_no"))


def read_sign_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sign archives from the ``delivered_files`` table in ``folder``."""
    return read_table(spark, folder, "delivered_files").where(
        F.col("file_path").startswith("signs/")
    )


def archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivered sign archives and return one row per line or rejected archive, with its status."""
    return load_sign_archives(
        read_sign_archives(spark, sf_dir), create_scratch_folder(spark, "signs")
    ).all_rows()


def delivered_pictures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered archives and return the valid train and test images with their ids."""
    return ingest_images(
        read_sign_archives(spark, sf_dir), RunFolder.scratch(spark, "signs")
    )


def pixel_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts and pixel statistics per source set and class, reporting invalid images under label -1."""
    return pixels.sign_profile(
        repartition_if_small(read_table(spark, sf_dir, "sign_images"))
    )


def epoch_batches(spark: SparkSession, sf_dir: str, epochs: int = 3) -> DataFrame:
    """Assign each valid image a row index and batch per epoch; only the training set is reshuffled."""
    # Pixel validation is the expensive step, so run it once and materialise only the keys.
    keys = materialise(
        pixels.valid_signs(read_table(spark, sf_dir, "sign_images")).select(
            "image_id", "source_set"
        )
    )
    batched = batches.epoch_batches(
        keys, "image_id", ["source_set"], F.col("source_set") == "train", epochs
    )
    return batched.select("epoch", "image_id", "source_set", "row_index", "batch_idx")


def augment(spark: SparkSession, sf_dir: str, epoch: int = 0) -> DataFrame:
    """Randomly flip and rotate the training images for one epoch, leaving test images unchanged.

    The result includes the sampled augmentation parameters.
    """
    valid = repartition_if_small(
        pixels.valid_signs(read_table(spark, sf_dir, "sign_images"))
    )
    return pixels.augment_signs(valid, epoch).select(
        "image_id", "label", "mirrored", "angle", "pixels"
    )


def geometry_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview augmentation by flipping, rotating and zooming each image at the augmentation limits."""
    valid = read_table(spark, sf_dir, "sign_images").where(
        pixels.pixel_fault().isNull()
    )
    return pixels.geometry_variants(repartition_if_small(valid))
