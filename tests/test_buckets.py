"""Test which buckets an upsert scans and rewrites."""

from __future__ import annotations

import random

import pytest

from fieldlake.sinks.buckets import MAX_BUCKETS, parse_bucket, buckets_for
from fieldlake.sinks.warehouse import Warehouse
from tests.support import make_df, values

ROW_SCHEMA = "key BIGINT, round STRING, note STRING"


def merge(warehouse, df):
    with warehouse.publish("run") as publication:
        publication.upsert("t", df, ["key"], partition="round")
    return publication.rows_written(["t"])["t"]


def make_two_rounds_df(spark, num_partitions=4):
    df = spark.range(40_100, numPartitions=num_partitions)
    return df.selectExpr(
        "id AS key", "if(id < 100, 'small', 'large') AS round", "'stored' AS note"
    )


def test_bucket_count_grows_with_partition_size():
    sizes = (0, 4_095, 4_096, 10_000, 10**6, 10**9, 10**13)
    assert list(map(buckets_for, sizes)) == [1, 1, 8, 16, 64, 512, MAX_BUCKETS]


def test_single_row_upsert_scans_and_rewrites_one_bucket_of_large_partition(
    spark, warehouse, monkeypatch
):
    merge(warehouse, make_two_rounds_df(spark))
    initial_folders = set(warehouse.tables()["t"].folders)
    original_scan = Warehouse.scan
    scanned_folders = set()

    def record_scan(self, name, table, folders):
        scanned_folders.update(folders)
        return original_scan(self, name, table, folders)

    monkeypatch.setattr(Warehouse, "scan", record_scan)
    assert merge(
        warehouse, make_df(spark, ROW_SCHEMA, [(777, "large", "edited")])
    ) == pytest.approx(40_000 / 64, rel=0.2)
    (rewritten_folder,) = initial_folders.difference(warehouse.tables()["t"].folders)
    assert {
        folder
        for folder in scanned_folders & initial_folders
        if folder.endswith("=large")
    } == {rewritten_folder}
    assert values(warehouse.read("t").groupBy("note").count()) == [
        ("edited", 1),
        ("stored", 40_099),
    ]


@pytest.mark.parametrize("tasks", [1, 24])
def test_writes_one_file_per_bucket_regardless_of_task_count(spark, warehouse, tasks):
    merge(warehouse, make_two_rounds_df(spark, tasks))
    assert len(warehouse.read("t").inputFiles()) == 64 + 1


def test_keys_match_across_partition_moves_rebucketing_and_compaction(spark, warehouse):
    rng, expected = random.Random(1), {key: (key, "a", "appended") for key in range(50)}
    warehouse.append(
        "t", make_df(spark, ROW_SCHEMA, expected.values()), "run", partition="round"
    )
    for batch_id, (size, rounds) in enumerate(
        [(5_000, "a"), (6_000, ["b"] * 9 + [None]), (9_000, "a"), (5, "abc")]
    ):
        batch = {
            key: (key, rng.choice(rounds), f"batch {batch_id}")
            for key in rng.sample(range(15_000), size)
        }
        merge(warehouse, make_df(spark, ROW_SCHEMA, batch.values()))
        expected |= batch
    assert {parse_bucket(folder)[1] for folder in warehouse.tables()["t"].folders} == {
        1,
        8,
        16,
    }
    with warehouse.publish("run") as publication:
        publication.delete(
            "t", make_df(spark, "key INT", [(expected.pop(key)[0],) for key in (3, 4)])
        )
    warehouse.compact("t")
    assert values(warehouse.read("t")) == sorted(expected.values())
    assert warehouse.superseded() and warehouse.expire() == warehouse.superseded() == []
    assert warehouse.read("t").count() == len(expected)
