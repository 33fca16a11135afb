"""Open files from within Spark tasks.

A DataFrame of files has a ``file_path`` column, plus either inline contents in ``file_bytes`` or a ``handle`` that
points to the file. Tasks can seek in files that have a handle, so those files have no size limit.
"""

import io
import typing
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column
from fitmill.storage import Location, materialise, create_scratch_folder

HANDLE = "handle"
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Buffered file contents are flushed to Spark once they reach this size.
BYTES_PER_BATCH = 8 * 2**20
READ_BUFFER_BYTES = 2**18


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def resolve_task_uri(folder: Location) -> str | None:
    """Return the URI tasks use for an existing folder, or None if Arrow lacks the scheme, a library or credentials."""
    uri = to_arrow_uri(folder.uri())
    try:
        fs, root = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(root).type == pa.fs.FileType.Directory else None
    except (pa.ArrowException, OSError):
        return None


def make_handle(folder_uri: str, relative_path: Column | str) -> Column:
    """Build a file handle struct from a folder URI and a path relative to it."""
    return F.struct(
        F.lit(folder_uri).alias("folder"), as_column(relative_path).alias("name")
    )


def make_file_opener() -> Callable[[Mapping], pa.NativeFile]:
    """Return a function that opens handles within a task, caching one file system connection per folder."""
    get_filesystem = cache(FileSystem.from_uri)

    def open_handle(handle: Mapping) -> pa.NativeFile:
        fs, root = get_filesystem(handle["folder"])
        return fs.open_input_file(f"{root.rstrip('/')}/{handle['name']}")

    return open_handle


def select_file_sources(files_df: DataFrame) -> DataFrame:
    """Select ``file_path`` and the column ``iter_open_files`` needs, without reading files that have a handle."""
    return files_df.select(
        "file_path", HANDLE if HANDLE in files_df.columns else "file_bytes"
    )


def iter_open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, typing.BinaryIO]]:
    """Yield (row, seekable file) pairs within a task. Each file stays open until the iterator advances."""
    open_handle = make_file_opener()
    for batch in batches:
        if HANDLE in batch.schema.names:
            for row in batch.to_pylist():
                with io.BufferedReader(
                    open_handle(row[HANDLE]), READ_BUFFER_BYTES
                ) as file:
                    yield row, file
        else:
            for row, content in zip(
                batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
            ):
                yield row, io.BytesIO(content.as_py())


def contents(
    locations: Column, read_fn: Callable[[Iterator[dict]], Iterator[bytes]]
) -> Column:
    """Return the bytes ``read_fn`` yields per struct in ``locations``. Nothing is read unless the column is used."""

    @F.arrow_udf("binary")
    def read_contents(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for rows_read, content in enumerate(read_fn(iter(batch.to_pylist())), 1):
                buffer.append(content)
                buffered_bytes += len(content)
                if buffered_bytes >= BYTES_PER_BATCH or rows_read == len(batch):
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0

    return read_contents(locations)


def read_file_contents() -> Column:
    """Return a binary column with the full contents of the file referenced by each row's handle."""

    def read_handles(handles: Iterator[dict]) -> Iterator[bytes]:
        for file in map(make_file_opener(), handles):
            with file:
                yield file.read()

    return contents(F.col(HANDLE), read_handles)


def create_staging_folder(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Create a scratch folder that tasks can write to, and return its Spark path and Arrow URI."""
    folder = create_scratch_folder(spark, purpose)
    uri = resolve_task_uri(Location(spark, folder))
    if uri is None:
        raise ValueError(
            f"tasks cannot open {folder}; set spark.checkpoint.dir to a file system that Arrow can reach"
        )
    return folder, uri


def stage_contents(content: Column, folder_uri: str) -> Column:
    """Write each value to a new file in the folder and return its name, preserving nulls. Retries use new names."""

    @F.arrow_udf("string")
    def write_files(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(folder_uri)

        def write_file(value: pa.Scalar) -> str:
            name = uuid.uuid4().hex
            with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                file.write(value.as_buffer())
            return name

        for batch in batches:
            yield pa.array(
                [write_file(value) if value.is_valid else None for value in batch],
                pa.string(),
            )

    return write_files.asNondeterministic()(content)


def with_handles(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``handle``, first staging files without a handle in scratch space."""
    if HANDLE in files_df.columns:
        return files_df.select("file_path", "size_bytes", HANDLE)
    _, uri = create_staging_folder(files_df.sparkSession, "files")
    size = F.length("file_bytes").cast("long")
    handle = make_handle(uri, stage_contents(F.col("file_bytes"), uri))
    return materialise(
        files_df.select("file_path", size.alias("size_bytes"), handle.alias(HANDLE))
    )
