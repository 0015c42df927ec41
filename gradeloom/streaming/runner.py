"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradeloom.workspace import scratch_scope


def catch_up(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    table_path: str,
    output_mode: str = "append",
) -> None:
    """Process all available micro-batches and stop, checkpointing next to ``table_path``.

    An interrupted batch is replayed with the same batch ID, so ``handle`` must be idempotent.
    DataFrames materialized during a batch are released when it ends.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle(batch, batch_id)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table_path}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
