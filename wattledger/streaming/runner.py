"""Start streaming queries that write micro-batches to tables with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.namespace import Namespace
from wattledger.sources.workspace import short_lived


def start_stream(
    df: DataFrame,
    namespace: Namespace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its ID.

    On restart, Spark replays the unfinished batch with the same rows and ID, so `process_batch`
    must be idempotent, even if it was interrupted partway through.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived():
            process_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.queryName(f"{namespace.name}.{name}")
        .option("checkpointLocation", namespace.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
