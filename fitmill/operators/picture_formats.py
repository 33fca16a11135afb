"""Decode additional image formats in the executor JVMs via Spark's ``image`` data source, without a Python codec.

This covers JPEG, TIFF, and less common PNG and BMP variants: paletted, interlaced, or greyscale with alpha. The data
source only reads files and filters them by name, so these images are detected from their header bytes and staged
in scratch space under plain file names.

``apply_to_any_format`` reduces images to small results in the decoding task and joins only those back to the input.
``ensure_decodable`` keeps the pixel data instead, for workloads that read an image repeatedly or enlarge it.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.paths import file_name
from fitmill.imaging.codecs import (
    ERROR_SIGNATURE,
    PNG_CHANNELS,
    PNG_SIGNATURE,
    RASTER_SIGNATURE,
)
from fitmill.imaging.headers import JPEG_SIGNATURE, TIFF_BYTE_ORDERS, find_header_error
from fitmill.sources.handles import stage_contents, resolve_task_uri
from fitmill.storage import Location, materialise, passing_folder, create_scratch_folder


def needs_jvm(content: Column) -> Column:
    """Check whether the header bytes indicate an image format that only the JVM can decode; false for null."""

    def matches_at(offset: int, *choices: bytes) -> Column:
        return F.substring(content, offset + 1, len(choices[0])).isin(
            *map(F.lit, choices)
        )

    # PNG stores the bit depth at byte 24, the colour type at 25 and the interlace method at 28.
    is_rare = ~matches_at(
        25, *(bytes([colour_type]) for colour_type in PNG_CHANNELS)
    ) | matches_at(28, b"\1")
    is_rare_png = matches_at(0, PNG_SIGNATURE) & (
        matches_at(24, b"\1", b"\2", b"\4") | (matches_at(24, b"\x08") & is_rare)
    )
    # BMP stores the plane count (always 1) at byte 26 and the bits per pixel at 28.
    is_rare_bmp = matches_at(0, b"BM") & matches_at(
        26, *(bytes([1, 0, bits, 0]) for bits in (1, 4, 8, 16, 32))
    )
    return (
        matches_at(0, JPEG_SIGNATURE)
        | matches_at(0, *TIFF_BYTE_ORDERS)
        | is_rare_png
        | is_rare_bmp
    ).eqNullSafe(True)


def ensure_decodable(
    files: DataFrame, output_dir: str | None = None, among: DataFrame | None = None
) -> DataFrame:
    """Return the same rows with ``file_bytes`` that every image operator can decode or report an error for.

    Images that need the JVM are decoded once and stored as raw rasters in ``output_dir`` (see ``apply_to_any_format``).
    Other rows pass through unchanged. A JVM-only scan first checks whether any such images exist; ``among`` is an
    optional superset of ``files`` that is cheaper to scan.
    """
    requires_jvm = needs_jvm(F.col("file_bytes"))
    if (files if among is None else among).where(requires_jvm).count() == 0:
        return files

    def keep_raster(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("file_bytes", "_raster").withColumn(
            "error", F.lit(None).cast("string")
        )

    packed = files.where(requires_jvm).select(
        F.struct(F.lit(0), *files.drop("file_bytes").columns), "file_bytes"
    )
    rasters = apply_to_any_format(
        packed.toDF("row", "file_bytes"), keep_raster, output_dir
    )
    content = F.coalesce(
        "_raster", F.concat(F.lit(ERROR_SIGNATURE), F.col("error").cast("binary"))
    )
    return files.where(~requires_jvm).union(
        rasters.select("row.*", content.alias("file_bytes")).select(files.columns)
    )


def apply_to_any_format(
    files: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply an image operator to PNG, BMP, JPEG and TIFF images, scanning ``files`` once.

    Like ``map_images``, ``operator`` must replace ``file_bytes`` with its results and ``error``, and use no other column.
    If tasks cannot write to scratch space, the operator is applied directly, and JPEG and TIFF then require Pillow.
    Results are materialised in ``output_dir``, which defaults to scratch space that lasts until the application ends.
    """
    spark = files.sparkSession
    content = F.col("file_bytes")

    @F.arrow_udf("string")
    def find_header_errors(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_header_error(value.as_py()) if value.is_valid else None
                for value in contents
            ],
            pa.string(),
        )

    with passing_folder(spark, "pictures") as staging_dir:
        if (uri := resolve_task_uri(Location(spark, staging_dir))) is None:
            return operator(files)
        jvm_content, output_dir = F.when(
            needs_jvm(content), content
        ), output_dir or create_scratch_folder(spark, "results")
        annotated = files.withColumn("_fault", find_header_errors(jvm_content))
        annotated = annotated.withColumn(
            "_staged", stage_contents(F.when(F.isnull("_fault"), jvm_content), uri)
        )
        results = operator(
            annotated.withColumn("file_bytes", F.when(~needs_jvm(content), content))
        )
        results = materialise(
            results.withColumn("error", F.coalesce("_fault", "error")).drop("_fault"),
            output_dir,
        )
        completed = results.where(F.isnull("_staged")).drop("_staged")
        pending = results.dropna(subset="_staged")
        if pending.isEmpty():
            return completed
        jvm_results = operator(_encode_rasters(spark.read.load(staging_dir, "image")))
        error = F.when(F.col("_decoded"), F.col("error")).otherwise(
            "damaged or unsupported picture"
        )
        metadata = pending.select(*files.drop("file_bytes").columns, "_staged")
        joined = metadata.join(jvm_results.withColumn("error", error), "_staged")
        return completed.union(
            materialise(joined.select(completed.columns), output_dir)
        )


def _encode_rasters(images: DataFrame) -> DataFrame:
    """Serialise decoded images to ``file_bytes`` containing only their shape and pixel data."""
    is_decoded = F.col("image.height") > 0
    shape = (
        F.unhex(F.lpad(F.hex(f"image.{dim}"), 8, "0"))
        for dim in ("height", "width", "nChannels")
    )
    raster = F.when(is_decoded, F.concat(F.lit(RASTER_SIGNATURE), *shape, "image.data"))
    return images.select(file_name("image.origin"), is_decoded, raster).toDF(
        "_staged", "_decoded", "file_bytes"
    )
