"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256 digest. Each record's raw header bytes are stored
separately with that digest, so joining the two tables reconstructs the original records byte for byte.
Digests are verified on ingestion, against the digest the record declares, and again on read.

Duplicate records keep their own headers and share one payload. Empty payloads and payloads of up to 2 GiB
are stored like any other, and an empty archive returns empty results.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.lookups import join_lookup
from fitmill.llm.warc import read_warc, warc_field
from fitmill.storage import Location, materialise, passing_folder

TABLE_SCHEMAS = {
    "headers": "warc_file string, record_no long, header binary, digest string, is_revisit boolean",
    "payloads": "digest string, payload binary",
}
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class Archive:
    """A directory of deliveries (ingested batches), each with its headers and new payloads. Single writer only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def add(self, warc_path: str) -> None:
        """Ingest the WARC files under a path as one atomic delivery.

        The source record for each new payload is chosen using digests only. Payloads are written directly to
        the archive, and are shuffled only if the set of existing and duplicate digests is too large to broadcast.
        """
        delivery_id = uuid.uuid4().hex
        target = self.folder / "deliveries" / delivery_id
        records = read_warc(self.spark, warc_path).withColumn(
            "digest", F.sha2("payload", 256)
        )
        _write(_verify_headers(records), target / "headers")

        record_id = F.struct("warc_file", "record_no")
        non_revisits = self._read("headers", [delivery_id]).where(~F.col("is_revisit"))
        digest_stats = non_revisits.groupBy("digest").agg(
            F.min(record_id).alias("first"), F.count("*").alias("count")
        )
        existing = self.payloads().select("digest", F.lit(True).alias("known"))
        duplicates = (
            digest_stats.join(existing, "digest", "left")
            .where("known OR count > 1")
            .withColumnRenamed("digest", "key")
        )
        with passing_folder(self.spark, "archive") as temp_dir:
            duplicates = materialise(duplicates, temp_dir)
            joined = join_lookup(
                records.where(~_is_revisit()),
                F.col("digest"),
                duplicates,
                "shared",
                record_id,
                counts=duplicates,
            )
            is_new = F.col("shared").isNull() | (
                F.col("shared.known").isNull() & (F.col("shared.first") == record_id)
            )
            _write(
                joined.where(is_new).select("digest", "payload"), target / "payloads"
            )
        (self.folder / "finished" / delivery_id).write_bytes(b"")

    def headers(self) -> DataFrame:
        """Return one header row per record. Revisit records use their declared digest if it is a SHA-256."""
        return self._read("headers", (self.folder / "finished").children())

    def payloads(self) -> DataFrame:
        return self._read("payloads", (self.folder / "finished").children())

    def records(self) -> DataFrame:
        """Reconstruct the original records, ready for ``write_warc``.

        Adds ``full_payload``, which resolves a revisit to the payload it references, if archived.
        Any other missing payload, or a digest mismatch, fails the job.
        """
        digest = F.col("digest")
        stored = F.col("stored.payload")
        payloads = self.payloads().withColumnRenamed("digest", "key")
        joined = join_lookup(
            self.headers(),
            digest,
            payloads,
            "stored",
            F.struct("warc_file", "record_no"),
            bulky=True,
        )
        is_valid = F.coalesce(F.sha2(stored, 256) == digest, F.col("is_revisit"))
        verified = joined.withColumn(
            "full_payload",
            _value_or_raise(stored, is_valid, "lost or damaged payload", digest),
        )
        payload = F.when(F.col("is_revisit"), F.lit(b"")).otherwise(
            F.col("full_payload")
        )
        return verified.withColumn("payload", payload).drop("stored")

    def _read(self, table: str, delivery_ids: list[str]) -> DataFrame:
        paths = (
            (self.folder / "deliveries" / delivery_id / table).path
            for delivery_id in delivery_ids
        )
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)


def _write(df: DataFrame, target: Location) -> None:
    df.write.parquet(target.path, compression="zstd")


def _is_revisit() -> Column:
    """Match revisits with an empty payload. Those with a partial payload are stored like responses to stay lossless."""
    return (F.length("payload") == 0) & warc_field("WARC-Type").eqNullSafe("revisit")


def _verify_headers(records: DataFrame) -> DataFrame:
    """Build the header table, verifying any declared SHA-1 or SHA-256 unless the record is marked as truncated."""
    declared = F.split(warc_field("WARC-Payload-Digest"), ":", 2)
    df = records.withColumns({"declared": declared, "is_revisit": _is_revisit()})
    algorithm = F.replace(F.lower(F.get("declared", 0)), F.lit("-"))
    expected = _digest_to_hex(F.get("declared", 1))
    actual = F.when(algorithm == "sha256", F.col("digest")).when(
        algorithm == "sha1", F.sha1("payload")
    )
    is_valid = (
        F.coalesce(actual == expected, F.lit(True))
        | warc_field("WARC-Truncated").isNotNull()
    )
    verified = _value_or_raise(
        F.col("digest"),
        is_valid,
        "wrong payload digest in",
        F.col("warc_file"),
        F.col("record_no"),
    )
    digest = F.when(~F.col("is_revisit"), verified).when(
        algorithm == "sha256", expected
    )
    return df.select(
        "warc_file", "record_no", "header", digest.alias("digest"), "is_revisit"
    )


def _digest_to_hex(digest: Column) -> Column:
    """Normalise a hex- or base32-encoded SHA-1 or SHA-256 digest to lowercase hex."""
    digits = F.translate(
        F.upper(digest), BASE32_ALPHABET + "=", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    )
    # Eight base32 digits map to ten hex digits.
    groups = F.regexp_extract_all(digits, F.lit(".{1,8}"), 0)
    hex_groups = F.transform(
        groups, lambda group: F.lpad(F.conv(F.rpad(group, 8, "0"), 32, 16), 10, "0")
    )
    decoded = F.left(F.array_join(hex_groups, ""), F.lit(64))
    return F.lower(F.when(F.length(digest).isin(40, 64), digest).otherwise(decoded))


def _value_or_raise(
    value: Column, is_valid: Column, message: str, *details: Column
) -> Column:
    return F.when(is_valid, value).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit(message), *details))
    )
