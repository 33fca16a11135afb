"""Small-file access and scratch space on whatever file system Spark is configured for."""

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    modified_ms: int
    size_bytes: int
    is_folder: bool


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """Return the sorted names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def entries(self) -> Iterator[Entry]:
        """Yield this folder's entries using a paginated listing."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            yield _entry_from_status(status.getPath().getName(), status)

    def matches(self) -> tuple["Location", list[Entry]]:
        """Resolve this path literally, or else as a glob. Return a base folder and the matches named relative to it."""
        if self.exists():
            root, statuses = self._path.getParent().toString(), [
                self._files.getFileStatus(self._path)
            ]
        else:
            root, statuses = re.split(r"[*?\[{]", self.path)[0].rpartition("/")[
                0
            ], self._files.globStatus(self._path)
        folder = Location(self.spark, root or ".")
        prefix_len = len(folder.absolute()) + 1
        return folder, [
            _entry_from_status(status.getPath().toString()[prefix_len:], status)
            for status in statuses or ()
        ]

    def stamp_in_name_order(self) -> None:
        """Set increasing modification times on this folder's files so that a file stream reads them in name order."""
        names = self.children()
        for modified_ms, name in enumerate(names, int(time.time() * 1000) - len(names)):
            self._files.setTimes((self / name)._path, modified_ms, -1)

    def make_folder(self) -> None:
        """Create this folder, which must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)


def _entry_from_status(name: str, status: JavaObject) -> Entry:
    return Entry(
        name, status.getModificationTime(), status.getLen(), status.isDirectory()
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch = Location(
        spark, f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    scratch.make_folder()
    scratch._files.deleteOnExit(scratch._path)
    return scratch.path


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary scratch folder that is deleted when the context exits."""
    scratch = Location(spark, create_scratch_folder(spark, purpose))
    try:
        yield scratch.path
    finally:
        scratch._files.delete(scratch._path, True)


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage, survives executor loss, and lets later scans prune columns.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitmill-"))
    return sc.getCheckpointDir()
