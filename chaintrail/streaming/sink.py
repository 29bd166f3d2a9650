"""Exactly-once writes of streaming micro-batches to a table store.

Spark replays a batch if the query stops after writing the output but before updating the
checkpoint. To make writes idempotent, the batch ID is committed atomically with the data, and
batches that are already committed are skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintrail.sources.files import Folder
from chaintrail.sources.scratch import new_folder, temporary_tables
from chaintrail.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class StoreSink:
    """A streaming sink that commits output tables and batch progress to a table store.

    Attributes:
        root: Root path of the store.
        checkpoint: Checkpoint location used to resume the query after a restart.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the query
            processes all available input and then stops.
    """

    root: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[Transaction, DataFrame], None],
        prepare: Callable[[TableStore, DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` in one transaction per micro-batch.

        For streaming aggregations, each batch contains only the updated groups. `prepare` runs
        before the transaction and returns the rows to write; its own commits must be idempotent.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(spark, self.root)
            stream_id = self._stream_id(spark)
            if batch_id <= store.commit.progress.get(stream_id, -1):
                # Consume the replayed batch anyway, or stateful operators won't update their state.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_tables(spark):
                if prepare:
                    batch_df = prepare(store, batch_df)
                with store.transaction() as transaction:
                    write_batch(transaction, batch_df)
                    transaction.record_progress(stream_id, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _stream_id(self, spark: SparkSession) -> str:
        """Read the query ID from the checkpoint. Batch IDs restart at 0 for a new query ID."""
        return json.loads(Folder(spark, self.checkpoint).read_text("metadata"))["id"]


def run_to_completion(
    spark: SparkSession, start_query: Callable[[StoreSink], StreamingQuery]
) -> TableStore:
    """Stream all available input into a new store on shared storage and return the store."""
    base_dir = new_folder(spark, "stream")
    sink = StoreSink(root=f"{base_dir}/tables", checkpoint=f"{base_dir}/checkpoint")
    start_query(sink).awaitTermination()
    return TableStore(spark, sink.root)
