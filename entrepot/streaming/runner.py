"""Shared checkpoint, trigger and output handling for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from entrepot.storage.versions import VersionedTable


@dataclass(frozen=True)
class StreamTarget:
    """A directory that holds a stream's output table and checkpoint.

    A stream restarted on the same directory resumes from its checkpoint. With a trigger
    ``interval`` such as ``"1 minute"`` it runs indefinitely; without one it processes all
    available data and stops.
    """

    folder: str
    interval: str | None = None

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def table(self, spark: SparkSession) -> VersionedTable:
        """Return the output table of a stream that writes versioned output."""
        return VersionedTable(spark, self.table_path)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream with this target's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def publish(
        self,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """After each batch, apply ``transform`` to the complete aggregate and overwrite the table.

        The write is idempotent: a batch replayed after a failure publishes the same rows again.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table(batch_df.sparkSession).replace(transform(batch_df), batch_id)

        return self.start(
            agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )
