"""An incrementally loaded table with a quarantine and a ledger of loaded sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.sinks.tables import VERSION, VersionedTable
from fitmill.storage import materialise

SECTION_COLUMN = "section"


def filter_new_files(existing: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """Return the ``files`` whose key is not in ``existing``.

    The keys are anti-joined first and the new ones materialised. They are usually few enough for Spark to
    broadcast, in which case no file content is shuffled, regardless of the size of ``existing``.
    """
    return files.join(
        materialise(files.select(key).join(existing, key, "left_anti")),
        key,
        "left_semi",
    )


class LoadedTable:
    """Accepted rows, quarantined rows and the ledger of sources, stored as three partitions of one table.

    A load writes all three in a single commit, so an interrupted job can neither lose a source nor load it
    twice. ``source_column`` identifies the file, archive or run that a row came from.
    """

    def __init__(self, spark: SparkSession, path: str, source_column: str):
        self._table = VersionedTable(spark, path)
        self.source = source_column

    def not_loaded(self, sources: DataFrame) -> DataFrame:
        """Return the ``sources`` that no committed load has recorded."""
        return (
            filter_new_files(self._ledger(), sources, self.source)
            if self._table.exists()
            else sources
        )

    def load(self, sources: DataFrame, parsed: DataFrame) -> None:
        """Write the ``parsed`` rows of ``sources``, superseding earlier loads of the same sources.

        Rows with a ``reason`` are quarantined. A source with no rows is still recorded in the ledger.
        """
        tagged = parsed.withColumn(
            SECTION_COLUMN,
            F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine"),
        )
        ledger = sources.select(self.source, F.lit("ledger").alias(SECTION_COLUMN))
        self._table.append(
            tagged.unionByName(ledger, allowMissingColumns=True),
            partition_by=[SECTION_COLUMN],
        )

    def accepted(self) -> DataFrame:
        """Return the accepted rows as a typed table."""
        return self.accepted_by_load().drop(VERSION)

    def accepted_by_load(self) -> DataFrame:
        """Return the accepted rows with their monotonically increasing load version in ``VERSION``."""
        return self._current("accepted").drop("status", "reason", "raw")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, each with its ``reason``."""
        return self._current("quarantine").drop(VERSION)

    def all_rows(self) -> DataFrame:
        """Return both accepted and quarantined rows, distinguished by ``status``."""
        return self._current("accepted", "quarantine").drop("reason", "raw", VERSION)

    def _ledger(self) -> DataFrame:
        return (
            self._table.read_versions()
            .where(F.col(SECTION_COLUMN) == "ledger")
            .select(self.source, VERSION)
        )

    def _current(self, *sections: str) -> DataFrame:
        df = self._table.read_versions().where(F.col(SECTION_COLUMN).isin(*sections))
        if len(self._table.paths()) > 1:
            latest_versions = (
                self._ledger().groupBy(self.source).agg(F.max(VERSION).alias(VERSION))
            )
            # There are usually few or no superseded loads, so Spark broadcasts them or eliminates the join.
            superseded = self._ledger().join(
                latest_versions, [self.source, VERSION], "left_anti"
            )
            df = df.join(superseded, [self.source, VERSION], "left_anti").select(
                df.columns
            )
        return df.drop(SECTION_COLUMN)
