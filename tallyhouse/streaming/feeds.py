"""Read a feed as a stream and process it in micro-batches, flagging first occurrences for deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.picking import flag_members
from tallyhouse.schemas import Table, to_ddl
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import default_settings
from tallyhouse.warehouse import Warehouse

# Deduplication state never expires, so keep it on disk in RocksDB rather than on the executor heap.
# Row count tracking is disabled because it costs an extra lookup for every id written.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Callback that takes the warehouse, the micro-batch and its name, which is stable across replays.
BatchStep = Callable[[Warehouse, DataFrame, str], object]


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, oldest first, with at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(table.columns))
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    ).parquet(folder)


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    step: BatchStep,
    every: str | None = None,
    within: Sequence[str] = (),
) -> StreamingQuery:
    """Run `step` on each micro-batch, using `every` as the trigger interval, or `availableNow` if it is unset.

    Rows get an `is_first` flag, which is true for the lowest `row_no` of each non-null `uniq_id`
    across the whole stream, or per group of the `within` columns, which must be non-null.
    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all rows for an id
    to one task, so the running minimum per id is unioned into the stream to mark the first occurrence.
    """
    grouped_by_id = stream.filter("uniq_id IS NOT NULL").groupBy("uniq_id", *within)
    markers = grouped_by_id.agg(F.min("row_no").alias("row_no")).selectExpr(
        "row_no", *within, "true AS is_marker"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch = materialize(batch)
            data_df = batch.filter("is_marker IS NULL").drop("is_marker")
            marker_df = batch.filter("is_marker")
            step(
                warehouse,
                flag_members(data_df, marker_df, ["row_no", *within], "is_first"),
                f"{name}-{batch_id:08d}",
            )

    writer = (
        stream.unionByName(markers, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
    )
    with default_settings(warehouse.spark, STATE_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
