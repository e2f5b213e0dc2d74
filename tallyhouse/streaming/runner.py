"""Read a folder as a stream and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Load, Warehouse


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using the table's schema."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_incremental_load(
    warehouse: Warehouse,
    stream: DataFrame,
    apply_batch: Callable[[Load, DataFrame], object],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch as one load.

    The batch ID is committed with the tables. On restart, Spark replays the last batch that it
    didn't checkpoint as complete, and the stored ID shows whether it was already applied.

    Args:
        checkpoint_path: The query's checkpoint location; it must be on shared storage.
        interval: The trigger interval, such as '1 minute'. If omitted, the query processes all
            available input and then stops.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last batch of stream {query_id}"
        load = warehouse.begin()
        if batch_id > load.marks.get(last_batch_key, -1):
            with scratch_scope(warehouse.spark):
                apply_batch(load, batch)
            load.compact()
            load.marks[last_batch_key] = batch_id
            load.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
