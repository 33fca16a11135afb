"""Read hand-sign images from zipped CSV files.

A compressed member is not splittable, so one task streams it line by line. The task locates the member through the
central directory and loads neither it nor the archive fully into memory, so an archive in a folder can be any size.
The lines are then repartitioned to be validated and parsed in parallel.
"""

import io
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.execution import repartition_evenly
from fitmill.operators.pixels import PIXELS, sign_fault
from fitmill.sources.handles import (
    READ_BUFFER_BYTES,
    iter_open_files,
    select_file_sources,
)
from fitmill.sources.zip_members import CORRUPTION_ERRORS, format_error, open_archive

HEADER = ",".join(
    ["label", *(f"pixel{number}" for number in range(1, PIXELS + 1))]
).encode()
DIGIT_FIELDS_PATTERN = r"\A[0-9]++(?:,[0-9]++)*+\z"
LINES_PER_BATCH = 1024
# A valid line is about 3 kB.
MAX_LINE_BYTES = 2**18
_LINE_FIELDS = "file_path string, line_no bigint, raw string, archive_fault string"


def parse_sign_archives(archives: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with ``status`` 'ok' or 'bad_line'.

    An archive that is corrupt, or does not contain exactly one CSV with the expected header, produces a
    single 'bad_archive' row. Rejected rows have a ``reason`` and keep their original text in ``raw``.
    """
    raw = F.col("raw")
    values = F.col("values")
    archive_fault = F.col("archive_fault")
    label = F.get(values, 0)
    pixels = F.slice(values, 2, PIXELS)
    reason = (
        F.when(archive_fault.isNotNull(), archive_fault)
        .when(values.isNull(), "a field is not a whole number")
        .when(F.size(values) != PIXELS + 1, f"not {PIXELS + 1} fields")
        .otherwise(sign_fault(label, pixels))
    )
    ok = F.col("reason").isNull()
    return (
        repartition_evenly(_unzip_lines(archives))
        .withColumn(
            "values",
            F.when(
                raw.rlike(DIGIT_FIELDS_PATTERN),
                F.split(raw, ",").try_cast("array<int>"),
            ),
        )
        .withColumn("reason", reason)
        .select(
            "file_path",
            "line_no",
            F.when(ok, "ok")
            .when(archive_fault.isNull(), "bad_line")
            .otherwise("bad_archive")
            .alias("status"),
            F.when(ok, label).alias("label"),
            F.when(ok, pixels.cast("array<float>")).alias("pixels"),
            "reason",
            F.when(~ok, raw).alias("raw"),
        )
    )


def _unzip_lines(archives: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LINE_FIELDS))

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (row["file_path"], *line)
            for row, file in iter_open_files(batches)
            for line in iter_archive_lines(file)
        )
        for chunk in batched(lines, LINES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema)

    return select_file_sources(archives).mapInArrow(unzip, _LINE_FIELDS)


def iter_archive_lines(file: BinaryIO) -> Iterator[tuple[int, str | None, str | None]]:
    """Yield ``(line_no, text, None)`` for each non-empty data line, or ``(0, None, error)`` for an invalid archive.

    A line longer than ``MAX_LINE_BYTES`` is truncated and suffixed with an ellipsis so that it fails validation.
    """
    try:
        archive = open_archive(file)
        member = _get_validated_member(archive)
    except CORRUPTION_ERRORS as error:
        yield 0, None, format_error(error)
        return
    with io.BufferedReader(archive.open(member), READ_BUFFER_BYTES) as stream:
        lines = iter(partial(stream.readline, MAX_LINE_BYTES), b"")
        next(lines)
        for line_no, line in enumerate(lines, 2):
            if len(line) == MAX_LINE_BYTES and not line.endswith(b"\n"):
                next((rest for rest in lines if rest.endswith(b"\n")), None)
                line += b"..."
            if line := _strip_line_ending(line):
                yield line_no, line.decode(errors="replace"), None


def _get_validated_member(archive: zipfile.ZipFile) -> zipfile.ZipInfo:
    members = [
        member for member in archive.infolist() if member.filename.endswith(".csv")
    ]
    if len(members) != 1:
        raise ValueError(f"{len(members)} CSV members instead of one")
    with archive.open(members[0]) as stream:
        if _strip_line_ending(stream.readline(len(HEADER) + 2)) != HEADER:
            raise ValueError("unexpected header")
        # Read the whole member first: the checksum is only verified at EOF, and a corrupt archive must yield no lines.
        while stream.read(2**20):
            pass
    return members[0]


def _strip_line_ending(line: bytes) -> bytes:
    return line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n")
