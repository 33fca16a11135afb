"""Build WARC records (ISO 28500) from pages, and read and write WARC files.

A record is a row with two binary columns. ``header`` is everything before the payload, verbatim: the WARC
fields and, for HTTP records, the HTTP start line and headers. ``payload`` is the rest of the record's block.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.columns import SLICE_BYTES, slice_batch, sanitize_text
from fitmill.llm.lookups import join_lookup
from fitmill.sources.folders import read_files
from fitmill.sources.handles import (
    iter_open_files,
    resolve_task_uri,
    select_file_sources,
)
from fitmill.storage import Location, materialise, passing_folder

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
# Below this size, a payload is smaller than the revisit fields needed to reference it.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_PER_FILE = 2**27
WARC_FILE_PATTERN = r"(?i)\.warc(\.gz)?\z"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(rb"\ncontent-length[ \t]*:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type[ \t]*:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")
_RECORD_SCHEMA = pa.schema(
    {
        "warc_file": pa.string(),
        "record_no": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one WARC record per row, storing the page's integer key in ``WARC-Page-ID``.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest key becomes a
    response record and the rest become revisit records. Rows that repeat that key and payload are also responses;
    null keys sort last. Null HTML becomes an empty payload, and pages of up to 2 GiB are not truncated. A null URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded to prevent header injection.
    """
    rows = pages.select(
        F.col(key_col).cast("long").alias("page_id"),
        _target_uri(url_col).alias("uri"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    capture = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "uri")
    by_digest = rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        F.col("digest").alias("key")
    )
    duplicates = materialise(
        by_digest.agg(F.min(capture).alias("first"), F.count("*").alias("count")).where(
            "count > 1"
        )
    )

    original = F.col("copies.first")
    size = F.length("payload")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture, captured_at),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, captured_at)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, original["page_id"]),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.when(is_revisit, 0).otherwise(size),
    }
    return join_lookup(
        rows,
        F.col("digest"),
        duplicates,
        "copies",
        salt=F.col("page_id"),
        counts=duplicates,
    ).select(
        F.concat(_format_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def warc_field(name: str) -> Column:
    """Extract a WARC header field by case-insensitive name; null if it is missing."""
    fields = F.substring_index(
        sanitize_text(F.col("header").cast("string")), LINE_END * 2, 1
    )
    return F.nullif(
        F.rtrim(F.regexp_extract(fields, rf"(?i)\n{name}[ \t]*:[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def serialize_record() -> Column:
    """Serialise a record to uncompressed WARC bytes."""
    return F.concat("header", "payload", F.lit(RECORD_END))


def write_warc(
    records: DataFrame,
    path: str,
    records_per_file: int | None = None,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Write records to ``.warc.gz`` files in a new folder, with one gzip member per record.

    Output rolls over to a new file at either limit. Tasks write staging files, and a commit step renames only those
    from task attempts that Spark accepted, so retries do not duplicate records.
    """
    spark = records.sparkSession
    folder = Location(records.sparkSession, path)
    folder.make_folder()
    if (uri := resolve_task_uri(folder)) is None:
        raise ValueError(
            f"tasks cannot write to {path}, because Arrow cannot reach its file system"
        )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for chunk in (
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        ):
            for header, payload in zip(*chunk.to_pydict().values()):
                yield zlib.compress(
                    header + payload + RECORD_END, zlib.Z_BEST_SPEED, GZIP_WBITS
                )

    def write_staging_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (fs, root), members = FileSystem.from_uri(uri), compress_records(batches)
        for first_member in members:
            name = f"{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=SLICE_BYTES
            ) as file:
                for count, member in enumerate(chain([first_member], members), 1):
                    file.write(member)
                    if count == records_per_file or file.tell() >= bytes_per_file:
                        break
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, part_id in zip(*batch.to_pydict().values()):
                target = f"{root}/part-{part_id:016x}.warc.gz"
                if not fs.get_file_info(target).is_file:
                    fs.move(f"{root}/{name}", target)
            yield batch

    staged_files = records.select("header", "payload").mapInArrow(
        write_staging_files, "name string"
    )
    with passing_folder(spark, "drafts") as scratch:
        manifest = materialise(
            staged_files.withColumn("place", F.monotonically_increasing_id()), scratch
        )
        manifest.mapInArrow(commit_files, manifest.schema).write.format("noop").mode(
            "append"
        ).save()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files (case-insensitive) under a path.

    Each row includes ``warc_file`` and ``record_no``. Tasks stream files of any size one record at a time, and each
    record must be under 2 GiB. A corrupt file fails the job with an error that names the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row, file in iter_open_files(batches):
            for record_no, (header, payload) in enumerate(
                _iter_file_records(row["file_path"], file)
            ):
                rows.append((row["file_path"], record_no, header, payload))
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    location = Location(spark, path)
    files = read_files(spark, path).where(F.col("file_path").rlike(WARC_FILE_PATTERN))
    root = location if location.is_folder() else location.matches()[0]
    sources = select_file_sources(files).withColumn(
        "file_path", F.concat(F.lit(f"{root.absolute()}/"), "file_path")
    )
    return sources.mapInArrow(
        parse_files, "warc_file string, record_no long, header binary, payload binary"
    )


def _iter_file_records(path: str, file: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    is_gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(0)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
    try:
        while first_line := stream.readline():
            yield _read_record(first_line, stream)
    except (gzip.BadGzipFile, EOFError, ValueError, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def _read_record(first_line: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    lines = [first_line]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    fields = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(fields)):
        raise ValueError("a record has no length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("a record does not end where its length says")
    if not _HTTP_CONTENT_TYPE.search(fields):
        return fields, block
    blank_line = _BLANK_LINE.search(block)
    payload_start = blank_line.end() if blank_line else len(block)
    return fields + block[:payload_start], block[payload_start:]


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as ``first_line``, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def _target_uri(url_col: str) -> Column:
    uri = sanitize_text(url_col)
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(uri, F.lit("")), F.lit("about:blank"))


def _record_id(capture: Column, captured_at: datetime) -> Column:
    """Build a deterministic, name-based UUID so retries are idempotent and revisits can reference their response."""
    name = F.concat_ws(
        " ",
        F.lit(captured_at.isoformat()),
        capture["page_id"],
        capture["uri"],
        "digest",
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
