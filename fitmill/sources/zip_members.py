"""Read the members of zip archives as a table of files.

Only an archive's central directory is read in a single task, using a few hundred bytes of memory per member. Members
can then be filtered, joined and repartitioned like any other rows, and each task seeks directly to its members. An
archive of any size is therefore extracted in parallel across the cluster without shuffling file contents.
"""

import calendar
import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.execution import SPLIT_BYTES, get_task_slots
from fitmill.sources.handles import (
    HANDLE,
    contents,
    make_file_opener,
    iter_open_files,
    with_handles,
)
from fitmill.storage import materialise

MEMBER = "member"
MEMBERS_PER_BATCH = 2**13
# Exceptions the standard library raises for an unreadable archive.
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
# Fixed-size part of the local file header: the signature, and the lengths of the name and extra field that follow.
_LOCAL_HEADER = "<4s22xHH"
_ENCRYPTED_FLAG = 0x1
_ZIP_INFO_ATTRS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
_MEMBER_FIELDS = (
    f"file_path string, modified bigint, fault string, {MEMBER} struct<archive: string, name: string, "
    f"{HANDLE}: struct<folder: string, name: string>, {', '.join(f'{name}: bigint' for name in _ZIP_INFO_ATTRS)}>"
)


class ReadFailure(Exception):
    """A file system error that does not imply a corrupt archive. The task fails and is retried."""


class _ReadErrorWrapper(io.RawIOBase):
    """A file wrapper that raises read errors as ``ReadFailure`` so they are not mistaken for corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.tell = file.tell
        self.seekable = file.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        # zipfile seeks before the start of a short archive and expects the OSError that a local file would raise.
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise ReadFailure(str(error)) from error


def open_archive(file: BinaryIO) -> zipfile.ZipFile:
    """Read the central directory. A corrupt archive raises one of ``CORRUPTION_ERRORS``, here or on member reads."""
    return zipfile.ZipFile(_ReadErrorWrapper(file))


def format_error(error: Exception) -> str:
    return str(error) or type(error).__name__


def read_members(archives: DataFrame) -> DataFrame:
    """Return ``file_path``, ``modified_at``, ``size_bytes``, ``member`` and ``file_bytes`` for each archived file.

    A corrupt central directory raises immediately, and a corrupt member when its ``file_bytes`` are read. Members with
    the same name are deduplicated if size and checksum match and raise otherwise, so input order never matters.
    """
    members = materialise(_list_members(with_handles(archives)))
    if error_row := members.dropna(subset="fault").first():
        raise ValueError(
            f"damaged archive {error_row[MEMBER].archive}: {error_row.fault}"
        )
    fingerprint = F.struct(f"{MEMBER}.file_size", f"{MEMBER}.CRC")
    files = members.groupBy("file_path").agg(
        F.timestamp_seconds(F.max("modified")).alias("modified_at"),
        F.max(f"{MEMBER}.file_size").alias("size_bytes"),
        F.min(MEMBER).alias(MEMBER),
        (F.min(fingerprint) != F.max(fingerprint)).alias("differs"),
    )
    files = materialise(files)
    total_bytes, conflict = files.agg(
        F.zeroifnull(F.sum("size_bytes")), F.min(F.when(files.differs, files.file_path))
    ).first()
    if conflict is not None:
        raise ValueError(f"the archives hold different files named {conflict}")
    num_partitions = max(
        get_task_slots(archives.sparkSession), math.ceil(total_bytes / SPLIT_BYTES)
    )
    return (
        files.drop("differs")
        .repartition(num_partitions, "file_path")
        .withColumn("file_bytes", read_member_contents())
    )


def read_member_contents() -> Column:
    """Return a column with the decompressed, checksum-verified content of each row's ``member``."""

    def extract_members(members: Iterator[dict]) -> Iterator[bytes]:
        open_handle = make_file_opener()
        for handle, archive_members in groupby(members, lambda member: member[HANDLE]):
            with open_handle(handle) as file:
                yield from (
                    _extract_member(_ReadErrorWrapper(file), member)
                    for member in archive_members
                )

    return contents(F.col(MEMBER), extract_members)


def _list_members(archives: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_MEMBER_FIELDS))

    def iter_members(row: dict, file: BinaryIO) -> Iterator[dict]:
        source = {"archive": row["file_path"], HANDLE: row[HANDLE]}
        try:
            directory = open_archive(file).infolist()
        except CORRUPTION_ERRORS as error:
            yield {"fault": format_error(error), MEMBER: source}
            return
        for info in (info for info in directory if not info.is_dir()):
            year, month, *rest = info.date_time
            yield {
                "file_path": info.filename,
                "modified": calendar.timegm((year, min(max(month, 1), 12), *rest)),
                "fault": (
                    f"{info.filename} is encrypted"
                    if info.flag_bits & _ENCRYPTED_FLAG
                    else None
                ),
                MEMBER: source
                | {"name": info.filename}
                | {name: getattr(info, name) for name in _ZIP_INFO_ATTRS},
            }

    def list_partition_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for row, file in iter_open_files(batches)
            for member in iter_members(row, file)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(members, MEMBERS_PER_BATCH)
        )

    return archives.mapInArrow(list_partition_members, _MEMBER_FIELDS)


def _extract_member(file: BinaryIO, member: dict) -> bytes:
    info = zipfile.ZipInfo(member["name"])
    for name in _ZIP_INFO_ATTRS:
        setattr(info, name, member[name])
    try:
        file.seek(info.header_offset)
        signature, *field_lengths = struct.unpack(
            _LOCAL_HEADER, file.read(struct.calcsize(_LOCAL_HEADER))
        )
        if signature != b"PK\x03\x04":
            raise zipfile.BadZipFile("it has no header")
        file.seek(file.tell() + sum(field_lengths))
        content = zipfile.ZipExtFile(file, "r", info).read()
        if len(content) != info.file_size:
            raise EOFError("it is cut off")
        return content
    except CORRUPTION_ERRORS as error:
        raise ValueError(
            f"damaged archive {member['archive']}, member {info.filename}: {format_error(error)}"
        ) from None
