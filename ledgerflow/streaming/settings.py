"""Source, trigger and checkpoint configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.scratch import scratch_scope
from ledgerflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Arrivals:
    """The input path pattern, batch size and trigger interval of a file stream.

    With an ``interval`` such as ``"1 minute"`` the stream runs until it is stopped. Without one it
    processes all available files and terminates; the next run resumes from the checkpoint.
    """

    pattern: str
    files_per_batch: int = 10_000
    interval: str | None = None


def start_stream(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    config: Arrivals,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on every micro-batch, checkpointing alongside the output tables.

    Spark may replay the last batch after a restart, so ``write_batch`` must be idempotent.
    """

    def write_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(**trigger)
        .foreachBatch(write_batch_with_cleanup)
        .start()
    )
