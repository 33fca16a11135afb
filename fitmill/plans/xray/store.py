"""Listing, decoding, profiling and preprocessing the images in the X-ray store."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.defaults import BATCH_SIZE, SEED
from fitmill.functions import paths
from fitmill.imaging.geometry import ImagePreprocessor
from fitmill.learning.xray_models import XRAY_PREPARATION
from fitmill.operators import pictures
from fitmill.operators.batches import epoch_batches
from fitmill.operators.picture_formats import ensure_decodable
from fitmill.operators.splits import StratifiedSampler
from fitmill.plans.xray.inputs import XrayInputs, read_training_images
from fitmill.sinks.loads import filter_new_files
from fitmill.sinks.picture_store import join_labels
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.tables import read_table
from fitmill.storage import materialise

# Normalisation applied to greyscale images before caching.
CACHE_PREPROCESSING = ImagePreprocessor(mean=0.5, std=0.25)
STATISTICS_SAMPLE_SIZE = 6000


def fill_tensor_cache(
    images: DataFrame,
    cache: RunFolder,
    preprocessor: ImagePreprocessor = CACHE_PREPROCESSING,
) -> DataFrame:
    """Preprocess and cache the images whose ``stem`` is not cached yet, and return the full cache.

    Each append is atomic, so an interrupted write adds nothing and a retry adds each stem once. Unreadable
    images are listed in ``unreadable`` and retried on the next run. Each preprocessing config has its own table.
    """
    config_parts = (f"{name}-{value}" for name, value in asdict(preprocessor).items())
    table = cache.tensor_table("_".join(["tensors", *config_parts]))
    pending = images.select(paths.stem("file_path").alias("stem"), "file_bytes")
    if table.exists():
        pending = filter_new_files(table.read(), pending, "stem")
    pending = ensure_decodable(pending)
    added = table.append(
        pictures.preprocess_images(pending, preprocessor)
        .where(pictures.is_readable())
        .drop("error")
    )
    cache.write(
        "unreadable",
        pictures.get_image_shapes(filter_new_files(added, pending, "stem")).select(
            "stem", "error"
        ),
    )
    return table.read()


def write_model_inputs(
    labelled: DataFrame,
    images: DataFrame,
    run: RunFolder,
    preprocessor: ImagePreprocessor = XRAY_PREPARATION,
    per_picture: pictures.Transform | None = None,
) -> DataFrame:
    """Write each labelled image as a model input with its target, and list the ``unreadable`` ones.

    Returns the readable rows; use ``pictures.transform_batches`` to apply a further batch-level transform.
    """
    joined = join_labels(
        images.select("image_index", "file_bytes"),
        labelled.select("image_index", "target"),
    )
    preprocessed = pictures.preprocess_images(
        ensure_decodable(joined, among=images), preprocessor, per_picture=per_picture
    )
    stored = run.tensor_table("inputs").replace(preprocessed)
    run.write(
        "unreadable",
        stored.where(~pictures.is_readable()).select("image_index", "error"),
    )
    return stored.where(pictures.is_readable()).drop("error")


def preprocess_epoch_images(
    images: DataFrame,
    epoch: int,
    preprocessor: ImagePreprocessor = ImagePreprocessor(),
    training: bool = True,
    seed: int = SEED,
    with_tensor: bool = True,
) -> DataFrame:
    """Resize and normalise the readable images for one epoch, also augmenting them if ``training`` is set."""
    if training:
        images = pictures.with_augmentation_params(images, "file_path", epoch, seed)
    preprocessed = pictures.preprocess_images(
        ensure_decodable(images),
        preprocessor,
        augment=training,
        with_tensor=with_tensor,
    )
    return preprocessed.where(pictures.is_readable()).drop("error")


def file_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the store's image files with folder, name, stem, extension and size."""
    return pictures.list_image_files(read_table(spark, sf_dir, "xray_files"))


def decode_grey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every stored file to greyscale; non-image files are kept and flagged as unreadable."""
    files = read_table(spark, sf_dir, "xray_files").select("file_path", "file_bytes")
    decoded = pictures.decode_greyscale_images(ensure_decodable(files))
    return decoded.select(
        "file_path",
        pictures.is_readable().alias("readable"),
        "height",
        "width",
        "channels",
        "grey",
    )


def image_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute file counts, sizes and pixel value ranges by folder and image shape."""
    return pictures.profile_shapes(read_table(spark, sf_dir, "xray_files"))


def pixel_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pixel mean and standard deviation of the resized training images, for normalising model inputs."""
    return pictures.compute_pixel_moments(
        ensure_decodable(read_training_images(spark, sf_dir).select("file_bytes"))
    ).agg(
        F.count_if(pictures.is_readable()).alias("pictures"),
        F.count_if(~pictures.is_readable()).alias("unreadable"),
        F.zeroifnull(F.sum("pixel_count")).alias("pixels"),
        *pictures.pooled_pixel_statistics(),
    )


def approximate_pixel_stats(
    spark: SparkSession, sf_dir: str, sample_size: int = STATISTICS_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the pixel mean and standard deviation from a random sample, decoding only the sampled images."""
    images = read_training_images(spark, sf_dir)
    sampler = StratifiedSampler(images, "file_path", SEED, "sample")
    moments = pictures.compute_pixel_moments(
        ensure_decodable(images.where(sampler.choose(sample_size)).select("file_bytes"))
    )
    counts = [
        F.lit(sampler.size).cast("long").alias("images"),
        F.count("*").alias("sampled"),
    ]
    return moments.agg(*counts, *pictures.pooled_pixel_statistics())


def tensor_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache the resized, normalised greyscale training images and return a summary of each."""
    cached = fill_tensor_cache(
        read_training_images(spark, sf_dir), RunFolder.scratch(spark, "xray")
    )
    return cached.select(
        "stem",
        F.col("channel_means")[0].alias("mean_value"),
        "min_value",
        "max_value",
        "middle_row",
    )


def model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each labelled training image as a full three-channel input tensor and return a summary of each."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    preprocessed = write_model_inputs(
        inputs.train_val(), inputs.images(), RunFolder.scratch(spark, "xray")
    )
    return preprocessed.select("image_index", "target", "channel_means", "middle_row")


def augment(spark: SparkSession, sf_dir: str, epoch: int = 0) -> DataFrame:
    """Write one epoch of flipped, rotated and zoomed training images as full tensors.

    Returns the augmentation parameters and a summary of each image.
    """
    images = read_training_images(spark, sf_dir).select("file_path", "file_bytes")
    augmented = (
        RunFolder.scratch(spark, "xray")
        .tensor_table("augmented")
        .replace(preprocess_epoch_images(images, epoch))
    )
    return augmented.select(
        "file_path",
        *pictures.AUGMENTATION_COLUMNS,
        F.col("channel_means")[0].alias("mean_value"),
        "middle_row",
    )


def batch_profile(
    spark: SparkSession, sf_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report the size, positive count and value range of each shuffled input batch, as a check before training."""
    inputs = XrayInputs.from_tables(spark, sf_dir)
    summaries = pictures.preprocess_images(
        ensure_decodable(inputs.images()), XRAY_PREPARATION, with_tensor=False
    )
    value_ranges = summaries.where(pictures.is_readable()).select(
        "image_index", "shape", "min_value", "max_value"
    )
    joined = materialise(inputs.dataset().join(value_ranges, "image_index"))
    batches = epoch_batches(
        joined,
        "image_index",
        ["list_name"],
        F.col("list_name") == "train_val",
        1,
        batch_size,
    )
    return batches.groupBy("list_name", "batch_idx", "shape").agg(
        F.count("*").alias("pictures"),
        F.sum("target").alias("positives"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
