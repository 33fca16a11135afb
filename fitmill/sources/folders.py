"""Read a folder of files as a DataFrame.

Spark's built-in file source skips empty files and names starting with ``.`` or ``_``, and keeps all paths on the
driver. This module writes a paginated, breadth-first listing to a table, so no process holds the full listing,
even for a flat folder.

- On a mounted file system, tasks stream the names, which are repartitioned before sizes and timestamps are fetched.
- Other file systems use Hadoop's paginated listing, which returns sizes and timestamps along with the names.

Tasks read file contents through Arrow. If Arrow cannot access the folder, Spark's ``binaryFile`` source is the
fallback: files then have no handle and are limited to 2 GiB, and reading one that Spark treats as hidden fails.
"""

import math
import os
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.execution import SPLIT_BYTES, create_small_dataframe, get_task_slots
from fitmill.functions.paths import file_name
from fitmill.sources.handles import (
    HANDLE,
    read_file_contents,
    make_handle,
    resolve_task_uri,
)
from fitmill.storage import Entry, Location, create_scratch_folder

NAMES_PER_PAGE = 2**16
# Marker and checksum files that Spark and this library write alongside data files.
METADATA_FILE_PATTERN = r"\A(_SUCCESS|_commit\.json|\..*\.crc)\z"
_ENTRY_FIELDS = (
    "file_path string, modified_ms bigint, size_bytes bigint, is_folder boolean"
)


def read_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Return one row per file: relative ``file_path``, ``modified_at``, ``size_bytes``, ``handle`` and ``file_bytes``.

    Contents are read only if ``file_bytes`` is used. Fails fast if ``folder`` does not exist.
    """
    root = Location(spark, folder)
    if not root.is_folder():
        raise FileNotFoundError(f"there is no folder {folder}")
    listing_path = create_scratch_folder(spark, "listing")
    reader = spark.read.schema(_ENTRY_FIELDS)
    pending_df = create_small_dataframe(spark, [("",)], "prefix string")
    level_paths = []
    while not level_paths or (recursive and not pending_df.isEmpty()):
        level_paths.append(f"{listing_path}/{len(level_paths)}")
        if root.uri().startswith("file:"):
            _list_mounted_entries(root.uri(), pending_df).write.parquet(level_paths[-1])
        else:
            _write_pages(spark, _list_remote_entries(root, pending_df), level_paths[-1])
        pending_df = (
            reader.parquet(level_paths[-1])
            .where("is_folder")
            .selectExpr("file_path || '/' AS prefix")
        )
    return _with_contents(reader.parquet(*level_paths), root, folder)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, a glob pattern, or a folder (excluding its metadata files) in the format of ``read_folder``."""
    location = Location(spark, path)
    if location.is_folder():
        return read_folder(spark, path).where(
            ~file_name("file_path").rlike(METADATA_FILE_PATTERN)
        )
    root, entries = location.matches()
    if not entries or any(entry.is_folder for entry in entries):
        raise FileNotFoundError(
            f"{path} is neither a file, a folder, nor a pattern that matches only files"
        )
    return _with_contents(
        create_small_dataframe(spark, entries, _ENTRY_FIELDS), root, path
    )


def iter_name_pages(folder: str) -> Iterator[tuple[str, ...]]:
    """Yield the entry names in a mounted folder, one page at a time."""
    with os.scandir(folder) as entries:
        yield from batched((entry.name for entry in entries), NAMES_PER_PAGE)


def _list_mounted_entries(uri: str, prefixes_df: DataFrame) -> DataFrame:
    num_partitions = get_task_slots(prefixes_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_FIELDS))
    fs, root = FileSystem.from_uri(uri)

    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            for page in iter_name_pages(f"{root}/{prefix}"):
                yield pa.record_batch({"file_path": [prefix + name for name in page]})

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in (batch["file_path"].to_pylist() for batch in batches):
            entries = [
                (
                    path,
                    info.mtime_ns // 10**6,
                    info.size,
                    info.type == FileType.Directory,
                )
                for path, info in zip(
                    paths, fs.get_file_info([f"{root}/{path}" for path in paths])
                )
                if info.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema)

    paths_df = prefixes_df.repartition(num_partitions).mapInArrow(
        list_names, "file_path string"
    )
    return paths_df.repartition(num_partitions, "file_path").mapInArrow(
        fetch_metadata, _ENTRY_FIELDS
    )


def _list_remote_entries(root: Location, prefixes_df: DataFrame) -> Iterator[Entry]:
    for (prefix,) in prefixes_df.toLocalIterator():
        for entry in (root / prefix).entries():
            yield entry._replace(name=prefix + entry.name)


def _write_pages(spark: SparkSession, entries: Iterable[Entry], path: str) -> None:
    create_small_dataframe(spark, [], _ENTRY_FIELDS).write.parquet(path)
    for page in batched(entries, NAMES_PER_PAGE):
        create_small_dataframe(spark, page, _ENTRY_FIELDS).write.parquet(
            path, mode="append"
        )


def _with_contents(entries_df: DataFrame, root: Location, path: str) -> DataFrame:
    modified_at = F.timestamp_millis("modified_ms").alias("modified_at")
    files_df = entries_df.where(~F.col("is_folder")).select(
        "file_path", modified_at, "size_bytes"
    )
    uri = resolve_task_uri(root)
    if uri is None:
        return _with_contents_from_spark(files_df, root, path)
    (total_bytes,) = files_df.agg(F.zeroifnull(F.sum("size_bytes"))).first()
    partitioned_df = files_df.repartition(
        max(get_task_slots(root.spark), math.ceil(total_bytes / SPLIT_BYTES))
    )
    return partitioned_df.withColumn(HANDLE, make_handle(uri, "file_path")).withColumn(
        "file_bytes", read_file_contents()
    )


def _with_contents_from_spark(
    files_df: DataFrame, root: Location, path: str
) -> DataFrame:
    binary_df = root.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    relative_path = F.substr("path", F.lit(len(root.absolute()) + 2))
    joined_df = files_df.join(
        binary_df.select(relative_path.alias("file_path"), "content").hint("merge"),
        "file_path",
        "left",
    )
    hidden_error = F.raise_error(
        F.concat(
            F.lit("only Spark can open this folder, and it does not read "), "file_path"
        )
    )
    content = F.when(F.col("size_bytes") == 0, F.lit(b"")).otherwise(
        F.coalesce("content", hidden_error)
    )
    return joined_df.select(*files_df.columns, content.alias("file_bytes"))
