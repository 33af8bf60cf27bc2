"""Streaming ingestion of spreadsheet files, deduplicated by content hash so each is decoded and ingested only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldlake.folders import materialize, scratch_folder
from fieldlake.operators.joins import union_all
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Publication, Warehouse
from fieldlake.sources import workbooks
from fieldlake.sources.landing import SCHEMAS
from fieldlake.streaming.feed import read_landing_stream, publish_batches, await_queries

LEDGER = "intake/ledger"
BRONZE = "bronze/workbook_rows"
QUARANTINE = "quarantine/unreadable_files"

_LEDGER_SCHEMA = """
    sha256 STRING, copy_count BIGINT, first_workbook_id BIGINT, first_landed_at TIMESTAMP,
    readable BOOLEAN, sheet_count INT, data_rows BIGINT"""


def _merge_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Merge partially populated ledger entries into one row per content hash."""
    landing_order = when(
        isnotnull("first_landed_at"), struct("first_landed_at", "first_workbook_id")
    )
    return entries_df.groupBy("sha256").agg(
        F.sum("copy_count").alias("copy_count"),
        min_by("first_workbook_id", landing_order).alias("first_workbook_id"),
        F.min("first_landed_at").alias("first_landed_at"),
        *(
            F.max(name).alias(name)
            for name in ("readable", "sheet_count", "data_rows")
            if name in entries_df.columns
        ),
    )


def _ingest_batch(files: DataFrame, publication: Publication) -> None:
    spark = files.sparkSession
    ledger_df = publication.warehouse.read(LEDGER)
    file_hashes_df = files.selectExpr(
        "sha2(file_bytes, 256) AS sha256",
        "1L AS copy_count",
        "workbook_id AS first_workbook_id",
        "landed_at AS first_landed_at",
    )
    with scratch_folder(spark) as scratch_dir:
        incoming_df = materialize(_merge_ledger_entries(file_hashes_df), scratch_dir)
        new_hashes_df = incoming_df.join(ledger_df, "sha256", "left_anti").selectExpr(
            "sha256", "first_workbook_id AS workbook_id"
        )
        new_files_df = files.join(new_hashes_df, "workbook_id")
        blocks_df = materialize(
            workbooks.read_blocks(new_files_df).join(new_hashes_df, "workbook_id"),
            scratch_dir,
        )
        file_stats_df = (
            blocks_df.where("block_no = 0")
            .groupBy("sha256")
            .agg(
                (count("error") == 0).alias("readable"),
                count("sheet_name").cast("int").alias("sheet_count"),
                coalesce(F.sum("data_rows"), lit(0)).alias("data_rows"),
            )
        )
        entries_df = _merge_ledger_entries(
            union_all(
                [
                    incoming_df,
                    file_stats_df,
                    ledger_df.join(incoming_df, "sha256", "left_semi"),
                ]
            )
        )
        bronze_df = workbooks.rows_of(blocks_df).withColumn(
            "_run_id", lit(publication.run_id)
        )
        run_concurrently(
            spark,
            partial(publication.append, BRONZE, bronze_df),
            partial(
                publication.append,
                QUARANTINE,
                new_files_df.join(workbooks.unreadable_files(blocks_df), "workbook_id"),
            ),
            partial(publication.upsert, LEDGER, entries_df, ["sha256"]),
        )


def start_file_ingestion(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each new file's rows to `BRONZE`, route unreadable files to `QUARANTINE`, and count copies in `LEDGER`."""
    warehouse.create(LEDGER, StructType.fromDDL(_LEDGER_SCHEMA))
    return publish_batches(
        files, warehouse, "workbook_intake", _ingest_batch, trigger_interval
    )


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream over all available files and return the ledger."""
    warehouse = Warehouse.fresh(spark)
    await_queries(
        start_file_ingestion(
            read_landing_stream(spark, data_dir, "workbooks", SCHEMAS["workbooks"]),
            warehouse,
        )
    )
    return warehouse.read(LEDGER)
