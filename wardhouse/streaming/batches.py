"""Helpers for running a handler on each micro-batch and replaying a stored table as a stream.

Streams keep their state in stored tables rather than in per-key state functions, which would
send all of a hot key's rows through one task. Spark may redeliver a micro-batch after a
restart. Every write carries the batch's label, which makes it idempotent, and handlers write their
output before their state, so a retry computes from the same state as the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from wardhouse.jobs.store import Store
from wardhouse.session import materialize_with_metric, create_scratch_path
from wardhouse.sources.files import HadoopDirectory


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handle(rows, label)` for each micro-batch, resuming from the checkpoint for `name`.

    The query stops once all available data is processed, unless `every` sets a trigger interval
    such as "1 minute".
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Persist the batch: handlers use it several times, and each use would re-read the source.
        try:
            handle(rows.persist(), f"{name}-{batch_id}")
        finally:
            rows.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{name}/progress")
        .trigger(**trigger)
        .start()
    )


class TableReplay:
    """Replays a stored table as a stream in roughly equal `batches`, ordered by `order` if given.

    Use this to backfill a stream's state from history before switching to live data. Each batch is
    written only after the previous one is processed, so ordering does not rely on file modification times.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[Column | str] = (), batches: int = 3
    ):
        spark = rows.sparkSession
        num_partitions = batches * spark.sparkContext.defaultParallelism
        partitioned_df = (
            rows.repartitionByRange(num_partitions, *order)
            if order
            else rows.repartition(num_partitions)
        )
        indexed_df, max_partition_id = materialize_with_metric(
            partitioned_df.withColumn("_part", spark_partition_id()), F.max("_part")
        )
        batch_index = floor(col("_part") * batches / ((max_partition_id or 0) + 1))
        replay_path = create_scratch_path(spark, "replay")
        self._waiting = [
            (f"{replay_path}/{i}", indexed_df.filter(batch_index == i).drop("_part"))
            for i in range(batches)
        ]
        self._open_stream = lambda: spark.readStream.schema(rows.schema).parquet(
            f"{replay_path}/*"
        )

    def feed(self, start_stream: Callable[[DataFrame], StreamingQuery]) -> None:
        """Write each batch and wait for the stream to process it. Call again to resume after a failure."""
        while self._waiting:
            batch_path, batch_df = self._waiting[0]
            if not HadoopDirectory(batch_df.sparkSession, batch_path).exists(
                "_SUCCESS"
            ):
                batch_df.write.parquet(batch_path, mode="append")
            start_stream(self._open_stream()).awaitTermination()
            del self._waiting[0]
