"""Streaming file readers and exactly-once publishing of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.names import quoted
from fieldlake.operators.columns import normalize_blanks
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Publication, Warehouse

# Caps the batch size so the first batch after a long downtime does not process the entire backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Every batch adds a folder to each partition it writes to. Partitions above this threshold are compacted.
MAX_FOLDERS_PER_PARTITION = 16


def read_landing_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    """Read a landing table as a Parquet file stream with an explicit schema."""
    # Without `maxFileAge` Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )
    # The braces make the path a glob, which can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def arriving_sheet(
    spark: SparkSession, data_dir: str, sheet: str, columns: Iterable[str]
) -> DataFrame:
    """Read a sheet as a stream of `row_id`, `export_id` and `columns`, with blanks normalized."""
    columns_ddl = "".join(f", {quoted(name)} STRING" for name in dict.fromkeys(columns))
    return normalize_blanks(
        read_landing_stream(
            spark, data_dir, sheet, f"row_id BIGINT, export_id BIGINT{columns_ddl}"
        )
    )


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, Publication], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch, with one publication per batch.

    The checkpoint is stored in the warehouse under `name`, so a restarted query resumes from it. Spark may
    replay the last batch after a restart; if that batch was already published, the write is skipped.

    Args:
        every: the trigger interval, such as `"5 minutes"`. If omitted, the query processes all available
            data and then stops.
        mode: Spark's output mode. With `update`, an aggregation emits only the groups that changed.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"{name}-{batch_id}"
        if any(table.run_id == run_id for table in warehouse.tables().values()):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.publish(run_id) as publication:
            write_batch(batch_df, publication)
            for table in [
                table
                for table, metadata in publication.changed.items()
                if metadata.partition
            ]:
                publication.compact(table, MAX_FOLDERS_PER_PARTITION)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(publish_once)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()


def publish_with_exports(
    stream_df: DataFrame,
    exports: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, Publication], object],
) -> StreamingQuery:
    """Run `publish_batches` on sheet rows joined with `exports`.

    Rows that arrive before their export record are buffered in the table `waiting/<name>`. They are written on the
    first start whose `exports` includes that record, even if no new files have arrived.
    """
    pending_table = f"waiting/{name}"

    def write_or_buffer(batch_df: DataFrame, publication: Publication) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: write_batch(batch_df.join(exports, "export_id"), publication),
            lambda: publication.append(
                pending_table,
                batch_df.join(exports, "export_id", "left_anti"),
                partition="export_id",
            ),
        )

    if (pending_metadata := warehouse.tables().get(pending_table)) and (
        folders := pending_metadata.folders_for(exports)
    ):
        # Reuse the last batch's run ID so that batch still counts as published if Spark replays it.
        with warehouse.publish(pending_metadata.run_id) as publication:
            ready_df = warehouse.scan(pending_table, pending_metadata, folders)
            write_batch(ready_df.join(exports, "export_id"), publication)
            publication.replace_partitions(
                pending_table, ready_df.limit(0), "export_id", old=exports
            )
    return publish_batches(stream_df, warehouse, name, write_or_buffer)


def publish_aggregate(
    groups: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that materializes a streaming aggregation by upserting each batch's changed groups into `table`."""

    def upsert_batch(updates_df: DataFrame, publication: Publication) -> None:
        publication.upsert(table, updates_df, key)

    warehouse.create(table, groups.schema)
    return publish_batches(groups, warehouse, table, upsert_batch, every, mode="update")


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
