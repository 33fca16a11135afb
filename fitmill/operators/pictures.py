"""Operators on DataFrames of image files, with the encoded content in ``file_bytes``.

Images are decoded and reduced in the task that scans them, so pixels are never shuffled.
A file that cannot be decoded keeps its row, with null results and the reason in ``error``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.arrays import rebatch
from fitmill.defaults import SEED
from fitmill.execution import repartition_if_small
from fitmill.functions import paths
from fitmill.functions.draws import bernoulli_flag, seeded_hash, uniform
from fitmill.functions.numbers import population_std
from fitmill.imaging.codecs import ImageDecodeError, decode_images
from fitmill.imaging.geometry import ImagePreprocessor, to_greyscale
from fitmill.imaging.packing import pack_tensor, unpack_tensor
from fitmill.operators.picture_formats import ensure_decodable

Transform = Callable[[np.ndarray], np.ndarray]
SHAPE_FIELDS = "height int, width int, channels int"
AUGMENTATION_COLUMNS = ("mirrored", "angle", "zoom")
# Buffered results are flushed to Spark whenever they reach this size.
RESULT_BYTES_PER_BATCH = 8 * 2**20


def is_readable() -> Column:
    """Return a predicate for rows that ``map_images`` processed without an error."""
    return F.col("error").isNull()


def map_images(
    files: DataFrame,
    func: Callable[..., tuple],
    result_ddl: str,
    arg_cols: Sequence[str] = (),
    tolerated: tuple[type[Exception], ...] = (),
    max_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each image, replacing ``file_bytes`` with the ``result_ddl`` columns and ``error``.

    ``func`` receives the ``height x width x channels`` array, followed by the row's ``arg_cols`` values.
    If it raises one of the ``tolerated`` exceptions, the exception is recorded in the row's ``error``.
    A PNG that would decompress to more than ``max_bytes`` is also recorded as an error.
    """
    passthrough_schema = files.drop("file_bytes").schema
    result_schema = StructType.fromDDL(f"{result_ddl}, error string")
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(result_schema)
    nulls = (None,) * (len(result_schema) - 1)

    def process_image(image: np.ndarray | ImageDecodeError, *args: object) -> tuple:
        if isinstance(image, ImageDecodeError):
            return *nulls, str(image)
        try:
            return *func(image, *args), None
        except tolerated as error:
            return *nulls, repr(error)

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), arrow_schema)
        ]
        return pa.record_batch(
            [*batch.select(passthrough_cols).columns, *columns],
            [*passthrough_cols, *arrow_schema.names],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = decode_images(
                (content.as_py() for content in batch["file_bytes"]), max_bytes
            )
            results, buffered_bytes = [], 0
            for end, result in enumerate(
                map(
                    process_image,
                    images,
                    *(batch[name].to_pylist() for name in arg_cols),
                ),
                1,
            ):
                results.append(result)
                buffered_bytes += sum(
                    memoryview(value).nbytes
                    for value in result
                    if isinstance(value, (bytes, np.ndarray))
                )
                if buffered_bytes >= RESULT_BYTES_PER_BATCH or end == len(batch):
                    yield build_output_batch(batch[end - len(results) : end], results)
                    results, buffered_bytes = [], 0

    return repartition_if_small(files).mapInArrow(
        process_partition, StructType([*passthrough_schema, *result_schema])
    )


def decode_greyscale_images(files: DataFrame) -> DataFrame:
    """Return each image's stored shape and its ``grey`` pixel values in row-major order."""
    return map_images(
        files,
        lambda image: (*image.shape, to_greyscale(image).astype(np.int32).ravel()),
        f"{SHAPE_FIELDS}, grey array<int>",
    )


def get_image_shapes(files: DataFrame) -> DataFrame:
    """Return each image's stored shape and its minimum and maximum pixel values, excluding alpha."""

    def get_shape_and_range(image: np.ndarray) -> tuple:
        return *image.shape, int(image[:, :, :3].min()), int(image[:, :, :3].max())

    return map_images(
        files, get_shape_and_range, f"{SHAPE_FIELDS}, min_level int, max_level int"
    )


def profile_shapes(files: DataFrame) -> DataFrame:
    """Aggregate file count, bytes and pixel range by folder and shape; unreadable files have shape 0 x 0 x 0."""
    files_with_size = files.select(
        paths.folder("file_path").alias("folder"),
        F.length("file_bytes").alias("size"),
        "file_bytes",
    )
    return (
        get_image_shapes(ensure_decodable(files_with_size))
        .groupBy(
            "folder",
            *(F.zeroifnull(dim).alias(dim) for dim in ("height", "width", "channels")),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("total_bytes"),
            F.min("min_level").alias("min_level"),
            F.max("max_level").alias("max_level"),
        )
    )


def list_image_files(files: DataFrame) -> DataFrame:
    """Return the path, folder, name, stem, extension and size of each file with an image extension."""
    size = (
        F.col("size_bytes") if "size_bytes" in files.columns else F.length("file_bytes")
    )
    return files.where(paths.has_image_extension("file_path")).select(
        "file_path",
        paths.folder("file_path").alias("folder"),
        paths.file_name("file_path").alias("file_name"),
        paths.stem("file_path").alias("stem"),
        paths.extension("file_path").alias("extension"),
        size.cast("long").alias("size_bytes"),
    )


def compute_pixel_moments(
    files: DataFrame, preprocessor: ImagePreprocessor = ImagePreprocessor()
) -> DataFrame:
    """Compute each preprocessed image's pixel count, sum and sum of squares, for ``pooled_pixel_statistics``."""

    def compute_moments(image: np.ndarray) -> tuple:
        pixels = np.broadcast_to(preprocessor.planes(image), preprocessor.shape).ravel()
        return len(pixels), pixels.sum(), pixels @ pixels

    return map_images(
        files,
        compute_moments,
        "pixel_count bigint, pixel_sum double, pixel_squares double",
    )


def pooled_pixel_statistics() -> list[Column]:
    """Return aggregate expressions for ``pixel_mean`` and ``pixel_std`` (population) over pixel moments."""
    count = F.sum("pixel_count")
    total = F.sum("pixel_sum")
    sum_squares = F.sum("pixel_squares")
    return [
        F.try_divide(total, count).alias("pixel_mean"),
        population_std(count, total, sum_squares).alias("pixel_std"),
    ]


def with_augmentation_params(
    files: DataFrame, key: str, epoch: int, seed: int = SEED
) -> DataFrame:
    """Add seeded random parameters: a ``mirrored`` flag, an ``angle`` within 10 degrees and a ``zoom`` within 10%."""
    return files.withColumns(
        {
            "mirrored": bernoulli_flag(seeded_hash(key, seed, "mirror", epoch), 0.5),
            "angle": uniform(seeded_hash(key, seed, "angle", epoch), -10.0, 10.0),
            "zoom": uniform(seeded_hash(key, seed, "zoom", epoch), 0.9, 1.1),
        }
    )


def preprocess_images(
    files: DataFrame,
    preprocessor: ImagePreprocessor,
    augment: bool = False,
    per_picture: Transform | None = None,
    with_tensor: bool = True,
) -> DataFrame:
    """Convert images to model input tensors.

    Each row gets the packed ``tensor`` (see ``unpack_tensor``), its ``shape``, and summary columns
    for verification: ``channel_means``, ``min_value``, ``max_value`` and the first channel's
    ``middle_row``. ``augment`` applies the parameters from ``with_augmentation_params``; otherwise
    images are only resized and normalised, as for validation. ``per_picture`` is a custom transform
    applied last. Spark cannot prune Python UDF output, so pass ``with_tensor=False`` if only the
    summary columns are needed.
    """

    def preprocess(image: np.ndarray, *augmentation_params: float) -> tuple:
        planes = preprocessor.planes(image, *augmentation_params)
        tensor = np.broadcast_to(planes, preprocessor.shape)
        if per_picture:
            planes = tensor = np.asarray(per_picture(tensor.copy()), np.float64)
        packed = pack_tensor(tensor) if with_tensor else None
        means = np.resize(planes.mean(axis=(1, 2)), len(tensor))
        return (
            tensor.shape,
            packed,
            means,
            planes.min(),
            planes.max(),
            planes[0, planes.shape[1] // 2].copy(),
        )

    result_ddl = (
        "shape array<int>, tensor binary, channel_means array<double>, min_value double, max_value double, "
        "middle_row array<double>"
    )
    preprocessed = map_images(
        files, preprocess, result_ddl, AUGMENTATION_COLUMNS if augment else ()
    )
    return preprocessed if with_tensor else preprocessed.drop("tensor")


def transform_batches(
    preprocessed: DataFrame,
    transform: Transform,
    passthrough_cols: Sequence[str],
    batch_size: int = 64,
) -> DataFrame:
    """Apply ``transform`` to tensor batches; return ``passthrough_cols`` with the new ``shape`` and ``tensor``."""
    inputs = preprocessed.dropna(subset="tensor").select(
        *passthrough_cols, "shape", "tensor"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            stacked = np.stack(
                list(
                    map(
                        unpack_tensor,
                        batch["tensor"].to_pylist(),
                        batch["shape"].to_pylist(),
                    )
                )
            )
            results = np.asarray(transform(stacked), "<f4")
            shapes = pa.array(
                [result.shape for result in results], pa.list_(pa.int32())
            )
            tensors = pa.array([result.tobytes() for result in results])
            yield from batch.select(passthrough_cols).append_column(
                "shape", shapes
            ).append_column("tensor", tensors).to_batches()

    return inputs.mapInArrow(process_partition, inputs.schema)
