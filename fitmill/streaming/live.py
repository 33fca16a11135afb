"""A stored table paired with the streaming query that updates it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitmill.sinks.tables import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query. ``read`` returns it as of the last completed micro-batch.

    The table can be read while the query runs, but does not exist before the first micro-batch.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that checks for new data at the given trigger interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop the query, and return the table."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def foreach_batch_writer(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows and its batch ID to ``process_batch``.

    Progress and state are checkpointed in ``<folder>/checkpoint``. An unfinished micro-batch is replayed
    on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def write_streaming_aggregate(
    aggregates: DataFrame, keys: Sequence[str], folder: str
) -> LiveTable:
    """Upsert a streaming aggregate into ``<folder>/current``; each micro-batch writes only the updated groups."""
    table = KeyedTable(aggregates.sparkSession, f"{folder}/current", keys)
    return LiveTable(
        foreach_batch_writer(
            aggregates, folder, lambda updates, _: table.merge(updates)
        ),
        table.read,
    )
