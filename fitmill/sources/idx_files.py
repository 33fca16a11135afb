"""Read digit images from pairs of IDX files, gzipped or uncompressed.

An image file holds the big-endian 32-bit integers 2051, count, 28 and 28, followed by the images. Its label file holds
2049 and count, followed by one byte per label. Row indices are derived from the headers, so no image data is shuffled.
An uncompressed pair is read in parallel by range; a gzipped pair is not splittable and is streamed by a single task.
"""

import gzip
import io
import math
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.execution import SPLIT_BYTES, get_task_slots
from fitmill.functions.paths import file_name
from fitmill.operators.pixels import PIXELS
from fitmill.operators.ranks import preceding_rows_window
from fitmill.sources.handles import (
    HANDLE,
    READ_BUFFER_BYTES,
    make_file_opener,
    with_handles,
)
from fitmill.storage import materialise

# Matches train-images-idx3-ubyte.gz or t10k-00002-labels.idx1-ubyte. Groups: source set, optional pair number, kind.
NAME_PATTERN = (
    r"\A(train|test|t10k)(?:-([0-9]+))?-(images|labels)[-.]idx[13]-ubyte(?:\.gz)?\z"
)
# Magic number and item dimensions for each kind of file.
LAYOUTS = {"images": (2051, (28, 28)), "labels": (2049, ())}
GZIP_SIGNATURE = b"\x1f\x8b"
IMAGES_PER_RANGE = SPLIT_BYTES // PIXELS
IMAGES_PER_BATCH = 2**13
_IMAGE_FIELDS = "source_set string, row_index bigint, label int, pixel_bytes binary"


def read_idx_pairs(
    files: DataFrame, images_per_range: int = IMAGES_PER_RANGE
) -> DataFrame:
    """Return ``source_set``, ``row_index``, ``label`` and ``pixel_bytes`` for every image in a table of files.

    ``row_index`` is zero-based within each set, ordered by pair number and position. Files with non-matching names are
    ignored, and an uncompressed copy takes precedence over a gzipped file. An invalid header, an unpaired file or a
    count mismatch raises immediately; a truncated, oversized or corrupt file raises when it is read.
    """
    pairs = materialise(_with_counts(_pair_files(files)))
    first_pair = pairs.orderBy(F.isnull("fault"), "source_set", "pair_no").first()
    if first_pair is None:
        raise FileNotFoundError("no file is named like train-images-idx3-ubyte")
    if first_pair.fault:
        raise ValueError(first_pair.fault)

    count = F.col("count")
    step = F.when(F.col("is_plain"), images_per_range).otherwise(F.col("count") + 1)
    offset = F.zeroifnull(
        F.sum(count).over(preceding_rows_window(["source_set"], ["pair_no"]))
    )
    starts = F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), step)
    ranges = pairs.withColumn("offset", offset).withColumn("start", F.explode(starts))
    ranges = ranges.withColumn("end", F.least(F.col("start") + step, count))
    (total_images,) = pairs.agg(F.sum(count)).first()
    num_partitions = max(
        get_task_slots(files.sparkSession), math.ceil(total_images / IMAGES_PER_RANGE)
    )
    return ranges.repartition(num_partitions).mapInArrow(_read_ranges, _IMAGE_FIELDS)


class _IdxFile:
    """An open IDX file with a validated header."""

    def __init__(self, raw: pa.NativeFile, name: str, kind: str):
        file, (magic, dims) = io.BufferedReader(raw, READ_BUFFER_BYTES), LAYOUTS[kind]
        self.name = name
        self.is_plain = not file.peek(2).startswith(GZIP_SIGNATURE)
        self._item_bytes = math.prod(dims)
        self._file = file if self.is_plain else gzip.GzipFile(fileobj=file, mode="rb")
        actual_magic, self.count, *actual_dims = struct.unpack(
            f">{2 + len(dims)}I", self._read(8 + 4 * len(dims))
        )
        if (actual_magic, tuple(actual_dims)) != (magic, dims):
            raise ValueError(f"{name}: wrong header")

    def skip(self, num_items: int) -> None:
        self._file.seek(num_items * self._item_bytes, io.SEEK_CUR)

    def read(self, num_items: int, to_end: bool) -> bytes:
        """Read ``num_items`` items. With ``to_end``, also check for EOF, which verifies a gzipped file's checksum."""
        return self._read(num_items * self._item_bytes, int(to_end))

    def _read(self, size: int, extra_bytes: int = 0) -> bytes:
        try:
            content = self._file.read(size + extra_bytes)
        except EOFError:
            raise ValueError(f"{self.name}: cut off") from None
        except (gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{self.name}: damaged ({error})") from None
        if len(content) != size:
            raise ValueError(
                f"{self.name}: {'cut off' if len(content) < size else 'longer than its header says'}"
            )
        return content


def _pair_files(files: DataFrame) -> DataFrame:
    """Return one row per source set and pair number, with its image and label files or an error in ``fault``."""
    source_set, pair_no, kind = (
        F.regexp_extract(file_name("file_path"), NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    idx_files = with_handles(files.where(kind != "")).withColumns(
        {
            "source_set": F.when(source_set == "train", "train").otherwise("test"),
            "pair_no": pair_no.try_cast("long"),
        }
    )
    file = F.struct("file_path", HANDLE)
    uncompressed_path = F.regexp_replace("file_path", r"\.gz\z", "")
    pairs = idx_files.groupBy("source_set", "pair_no").agg(
        *(
            F.min(F.when(kind == kind_name, file)).alias(kind_name)
            for kind_name in LAYOUTS
        ),
        F.count_distinct(uncompressed_path).alias("files"),
    )
    is_unpaired = F.isnull("images") | F.isnull("labels")
    error = F.when(is_unpaired, "no partner").when(
        F.col("files") > 2, "its pair comes twice"
    )
    return pairs.withColumn(
        "fault",
        F.concat(
            F.coalesce("images.file_path", "labels.file_path"), F.lit(": "), error
        ),
    )


def _with_counts(pairs: DataFrame) -> DataFrame:
    fields = [("count", pa.int64()), ("is_plain", pa.bool_()), ("fault", pa.string())]

    def inspect_pair(pair: dict) -> tuple:
        if pair["fault"]:
            return None, None, pair["fault"]
        try:
            with _open_pair(pair) as (images, labels):
                return images.count, images.is_plain and labels.is_plain, None
        except ValueError as error:
            return None, None, str(error)

    @F.arrow_udf("struct<count: bigint, is_plain: boolean, fault: string>")
    def read_headers(batch: pa.Array) -> pa.Array:
        return pa.array(
            [inspect_pair(pair) for pair in batch.to_pylist()], pa.struct(fields)
        )

    inspected = pairs.repartition(get_task_slots(pairs.sparkSession))
    inspected = inspected.withColumn(
        "headers", read_headers(F.struct(*LAYOUTS, "fault"))
    )
    return inspected.select("source_set", "pair_no", *LAYOUTS, "headers.*")


@contextmanager
def _open_pair(pair: Mapping) -> Iterator[tuple[_IdxFile, _IdxFile]]:
    with ExitStack() as stack:
        open_handle = make_file_opener()
        images, labels = (
            _IdxFile(
                stack.enter_context(open_handle(pair[kind][HANDLE])),
                pair[kind]["file_path"],
                kind,
            )
            for kind in LAYOUTS
        )
        if images.count != labels.count:
            raise ValueError(
                f"{images.name}: {images.count} pictures, but {labels.count} labels"
            )
        yield images, labels


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_pair(split) as files:
            for file in files:
                file.skip(split["start"])
            for batch_start in range(
                split["start"], max(split["end"], 1), IMAGES_PER_BATCH
            ):
                size = min(IMAGES_PER_BATCH, split["end"] - batch_start)
                pixels, labels = (
                    file.read(size, to_end=batch_start + size == split["count"])
                    for file in files
                )
                images = pa.Array.from_buffers(
                    pa.binary(PIXELS), size, [None, pa.py_buffer(pixels)]
                )
                yield pa.record_batch(
                    {
                        "source_set": pa.repeat(split["source_set"], size),
                        "row_index": split["offset"] + batch_start + np.arange(size),
                        "label": np.frombuffer(labels, np.uint8).astype(np.int32),
                        "pixel_bytes": images.cast(pa.binary()),
                    }
                )
