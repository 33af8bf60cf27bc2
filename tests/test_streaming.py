"""Streaming results must match the equivalent batch SQL despite shuffled input files and query restarts."""

from __future__ import annotations

import hashlib
import os
import random
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldlake.expected_sql import load_expected_sql
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import SCHEMAS, Landing
from fieldlake.streaming import feed, files, households, treatments
from fieldlake.streaming.feed import read_landing_stream, arriving_sheet, await_queries
from fieldlake.surveys.sheets import HOUSEHOLDS
from tests.support import (
    to_row_multiset,
    day,
    query_duckdb,
    entry,
    make_df,
    make_landing_table,
    sample_dir,
    make_submission,
    values,
    make_workbook,
    xlsx,
)


def land_sample_part(folder: Path, table: str, part_index: int) -> None:
    """Write one of three shuffled parts of a sample table. Each part's mtime is a year earlier than the previous one."""
    rows = pq.read_table(sample_dir() / f"{table}.parquet")
    shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
    staging_path = folder / f"{table}.parquet" / f"_{part_index}.parquet"
    staging_path.parent.mkdir(exist_ok=True)
    pq.write_table(rows.take(shuffled_indices[part_index::3]), staging_path)
    os.utime(staging_path, (day(-365 * part_index).timestamp(),) * 2)
    staging_path.rename(staging_path.with_name(f"{part_index}.parquet"))


def crash_after_publishing(start, monkeypatch) -> None:
    """Fail after publishing a batch but before Spark commits it to the checkpoint, forcing a replay on restart."""
    original_commit = Warehouse._commit

    def commit_and_crash(self, publication):
        original_commit(self, publication)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "_commit", commit_and_crash)
        start()


def feed_in_thirds(folder: Path, tables: list[str], start, monkeypatch) -> None:
    for part_index, run_stream in enumerate(
        [start, partial(crash_after_publishing, start, monkeypatch), start]
    ):
        for table in tables:
            land_sample_part(folder, table, part_index)
        run_stream()


def assert_matches_sql(df, job: str) -> None:
    assert to_row_multiset(df.toArrow()) == to_row_multiset(
        query_duckdb(sample_dir(), load_expected_sql(job))
    )


@pytest.fixture
def exports(spark):
    return Landing.at(spark, str(sample_dir())).exports_with(HOUSEHOLDS)


def test_gold_stream_matches_batch_and_stores_rootless_rows_once(
    spark, exports, warehouse, tmp_path, monkeypatch
):
    def start():
        stream = arriving_sheet(
            spark, str(tmp_path), "households", households.GOLD_COLUMNS
        )
        await_queries(households.start_gold_stream(stream, exports, warehouse))

    feed_in_thirds(tmp_path, ["households"], start, monkeypatch)
    assert_matches_sql(
        warehouse.read(households.GOLD).drop("exported_at", "round_name"),
        "stream_gold_upsert",
    )
    ids_df = Landing.at(spark, str(sample_dir())).rows(
        HOUSEHOLDS, "_uuid", "meta_rootuuid"
    )
    rootless_df = ids_df.where("_uuid IS NULL AND meta_rootuuid IS NULL")
    assert (
        values(warehouse.read(households.ROOTLESS), "row_id")
        == values(rootless_df, "row_id")
        != []
    )


def test_daily_counts_stream_matches_batch(
    spark, exports, warehouse, tmp_path, monkeypatch
):
    def start():
        stream = arriving_sheet(
            spark, str(tmp_path), "households", households.DAILY_COLUMNS
        )
        await_queries(households.start_daily_counts_stream(stream, exports, warehouse))

    feed_in_thirds(tmp_path, ["households"], start, monkeypatch)
    assert_matches_sql(warehouse.read(households.DAILY), "stream_daily_submissions")


def test_rows_arriving_before_export_metadata_are_counted_once_after_restart(
    spark, exports, warehouse
):
    def start(known_exports):
        read_sheet = partial(arriving_sheet, spark, str(sample_dir()), "households")
        await_queries(
            households.start_gold_stream(
                read_sheet(households.GOLD_COLUMNS), known_exports, warehouse
            )
        )
        await_queries(
            households.start_daily_counts_stream(
                read_sheet(households.DAILY_COLUMNS), known_exports, warehouse
            )
        )

    start(exports.where("export_id % 2 = 0"))
    assert not warehouse.read("waiting/live_households").isEmpty()
    start(exports)
    assert_matches_sql(
        warehouse.read(households.GOLD).drop("exported_at", "round_name"),
        "stream_gold_upsert",
    )
    assert_matches_sql(warehouse.read(households.DAILY), "stream_daily_submissions")
    assert (
        warehouse.read("waiting/live_households").join(exports, "export_id").isEmpty()
    )


def test_out_of_order_children_and_households_are_joined_across_restarts(
    spark, warehouse, tmp_path, monkeypatch
):
    def start():
        household_stream = arriving_sheet(
            spark, str(tmp_path), "households", treatments.HOUSEHOLD_COLUMNS
        )
        child_stream = arriving_sheet(
            spark, str(tmp_path), "treatments", treatments.CHILD_COLUMNS
        )
        await_queries(
            treatments.start_link_stream(household_stream, child_stream, warehouse)
        )

    feed_in_thirds(tmp_path, ["households", "treatments"], start, monkeypatch)
    assert_matches_sql(warehouse.read(treatments.LINKED), "stream_repeat_linking")


def test_late_export_scans_only_its_partitions_and_fragmented_partitions_are_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    exports = make_df(
        spark, "export_id BIGINT, round_name STRING", [(n, "r") for n in range(1, 10)]
    )
    original_read = Warehouse.read
    scanned_partitions = {}

    def land_and_process(*export_ids):
        name = uuid.uuid4().hex
        household_rows = [
            make_submission(f"{name}{n}", export_id=n, _submission_time=f"2025-0{n}-09")
            for n in export_ids
        ]
        child_rows = [
            entry(household["_uuid"], export_id=household["export_id"])
            for household in household_rows
        ]
        for table, rows in {
            "households": household_rows,
            "treatments": child_rows,
        }.items():
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_landing_table(table, rows),
                tmp_path / f"{table}.parquet" / f"{name}.parquet",
            )
        read_sheet = partial(arriving_sheet, spark, str(tmp_path))
        link_inputs = read_sheet(
            "households", treatments.HOUSEHOLD_COLUMNS
        ), read_sheet("treatments", treatments.CHILD_COLUMNS)
        await_queries(
            treatments.start_link_stream(*link_inputs, warehouse),
            households.start_daily_counts_stream(
                read_sheet("households", households.DAILY_COLUMNS), exports, warehouse
            ),
        )

    def read_and_record_partitions(self, name, *args, **kwargs):
        df = original_read(self, name, *args, **kwargs)
        scanned_partitions[name] = {
            Path(file).parent.name.partition("=")[2] for file in df.inputFiles()
        }
        return df

    land_and_process(*range(1, 9))
    monkeypatch.setattr(Warehouse, "read", read_and_record_partitions)
    monkeypatch.setattr(feed, "MAX_FOLDERS_PER_PARTITION", 1)
    land_and_process(1, 9)
    assert (
        scanned_partitions[treatments.ARRIVED],
        scanned_partitions[households.UPLOADS],
    ) == ({"1"}, {"2025-01-06"})
    assert len(warehouse.tables()[treatments.LINKED].folders) == 9
    assert warehouse.read(treatments.LINKED).count() == 10


def test_each_rule_failure_is_logged_and_counted_once(
    spark, warehouse, tmp_path, monkeypatch
):
    def start():
        stream = arriving_sheet(
            spark, str(tmp_path), "treatments", treatments.RULE_COLUMNS
        )
        await_queries(*treatments.start_validation_streams(stream, warehouse))

    feed_in_thirds(tmp_path, ["treatments"], start, monkeypatch)
    rule_counts_df = warehouse.read(treatments.TALLIES)
    assert_matches_sql(rule_counts_df, "stream_rule_monitor")
    logged_counts_df = (
        warehouse.read(treatments.FINDINGS).groupBy("export_id", "rule_id").count()
    )
    assert (
        values(logged_counts_df)
        == values(
            rule_counts_df.where("failed_rows > 0"),
            "export_id",
            "rule_id",
            "failed_rows",
        )
        != []
    )


def test_query_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, tmp_path
):
    land_sample_part(tmp_path, "treatments", 0)
    stream = arriving_sheet(spark, str(tmp_path), "treatments", treatments.RULE_COLUMNS)
    findings_query, counts_query = treatments.start_validation_streams(
        stream, warehouse, every="200 milliseconds"
    )
    try:
        for part_index in (1, 2):
            land_sample_part(tmp_path, "treatments", part_index)
            counts_query.processAllAvailable()
    finally:
        findings_query.stop()
        counts_query.stop()
    assert_matches_sql(warehouse.read(treatments.TALLIES), "stream_rule_monitor")


def test_each_distinct_file_is_ingested_once(spark, warehouse, tmp_path, monkeypatch):
    valid = xlsx({"a": [["h"], ["1"], [], ["2"]], "b": [["h"]]})
    other_valid = xlsx({"a": [["h"], ["3"]]})
    corrupt = valid[:50]
    batches = [
        [make_workbook(5, valid), make_workbook(6, corrupt)],
        [
            make_workbook(4, valid),
            make_workbook(7, other_valid),
            make_workbook(8, other_valid),
            make_workbook(9, corrupt),
        ],
        [make_workbook(3, valid, landed_at=day(4))],
    ]
    (tmp_path / "workbooks.parquet").mkdir()

    def start():
        await_queries(
            files.start_file_ingestion(
                read_landing_stream(
                    spark, str(tmp_path), "workbooks", SCHEMAS["workbooks"]
                ),
                warehouse,
            )
        )

    for batch_index, run_stream in enumerate(
        [start, partial(crash_after_publishing, start, monkeypatch), start]
    ):
        pq.write_table(
            make_landing_table("workbooks", batches[batch_index]),
            tmp_path / "workbooks.parquet" / f"{batch_index}.parquet",
        )
        run_stream()
    ledger = {
        row[0]: row[1:]
        for row in values(warehouse.read(files.LEDGER).drop("first_landed_at"))
    }
    assert ledger == {
        hashlib.sha256(valid).hexdigest(): (3, 3, True, 2, 2),
        hashlib.sha256(other_valid).hexdigest(): (2, 7, True, 1, 1),
        hashlib.sha256(corrupt).hexdigest(): (2, 6, False, 0, 0),
    }
    assert values(warehouse.read(files.BRONZE), "cells") == [["1"], ["2"], ["3"]]
    assert values(warehouse.read(files.QUARANTINE), "workbook_id", "file_bytes") == [
        (6, corrupt)
    ]
