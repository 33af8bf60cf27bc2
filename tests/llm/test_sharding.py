from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
import xxhash

from fieldlake.llm import jobs
from fieldlake.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, write_corpus
from tests.support import settings, values

TREE = ShardTree.regular(regions=2, racks=4, shards=5)
ROW_COUNT = 80_000


def collect_shard_assignments(spark, *trees):
    ids_df = spark.range(ROW_COUNT).toDF("doc_id")
    assignments_df = ids_df.select(
        *(tree.place()["shard"].alias(str(i)) for i, tree in enumerate(trees))
    )
    return list(zip(*assignments_df.toArrow().to_pydict().values()))


def reweight_tree(weights):
    return ShardTree(
        tuple(
            replace(shard, weight=weights.get(shard.number, 1.0))
            for shard in TREE.shards
        )
    )


def assert_contiguous_slots(assigned_df):
    slots = values(assigned_df, "shard", "slot")
    assert slots == [
        (shard, slot)
        for shard, n in sorted(Counter(s for s, _ in slots).items())
        for slot in range(n)
    ]


def reference_shard(doc_id, shards):
    """Return the shard for a document ID using weighted rendezvous hashing at each tree level."""
    key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42)
    path_weights = {
        (s.generation, s.region, s.rack, s.number): s.weight for s in shards if s.weight
    }

    def score_child(child):
        mixed = key ^ xxhash.xxh3_64_intdigest(repr(list(child)).encode())
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        return math.log(mixed / 2**64) / sum(
            weight
            for path, weight in path_weights.items()
            if path[: len(child)] == child
        )

    selected_path = ()
    for depth in (2, 3, 4):
        selected_path = max(
            {
                path[:depth]
                for path in path_weights
                if path[: len(selected_path)] == selected_path
            },
            key=score_child,
        )
    return selected_path[-1]


def test_shard_assignments_match_reference(spark):
    tree = reweight_tree({0: 3.0, 7: 0.0, 39: 0.5}).with_shard("region1", "rack2", 2.0)
    assert collect_shard_assignments(spark, tree)[:3000] == [
        (reference_shard(doc_id, tree.shards),) for doc_id in range(3000)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = reweight_tree({0: 3.0, 7: 0.0, 39: 0.5})
    counts = Counter(shard for (shard,) in collect_shard_assignments(spark, tree))
    total_weight = sum(shard.weight for shard in tree.shards)
    assert all(
        counts[shard.number]
        == pytest.approx(ROW_COUNT * shard.weight / total_weight, rel=0.12)
        for shard in tree.shards
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    expanded_tree = TREE.with_shard("region0", "rack0")
    assignments = collect_shard_assignments(
        spark, TREE, expanded_tree, expanded_tree.with_shard("region2", "rack0")
    )
    for step, new in enumerate((40, 41)):
        moves = [
            row[step : step + 2] for row in assignments if row[step] != row[step + 1]
        ]
        assert set(moves) == {(old, new) for old in range(new)}
        assert len(moves) == pytest.approx(ROW_COUNT / (new + 1), rel=0.1)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    assignments = collect_shard_assignments(
        spark, TREE, reweight_tree({0: 1.5, 1: 0.5}), reweight_tree({0: 1.5, 5: 0.5})
    )
    rack_moves, region_moves = (
        {(row[0], row[i]) for row in assignments if row[0] != row[i]} for i in (1, 2)
    )
    assert rack_moves and all(
        max(old, new) < 5 and (old == 1 or new == 0) for old, new in rack_moves
    )
    assert region_moves and all(
        max(old, new) < 20 and (5 <= old < 10 or new < 5) for old, new in region_moves
    )


def test_writes_edge_case_rows_in_slot_order_and_preserves_columns(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(i, f"text {i}") for i in range(100, 400)]
    assigned_df = assign_shards(documents(spark, rows), ShardTree.regular(2, 1, 2))
    assert_contiguous_slots(assigned_df)
    write_shards(assigned_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert values(written_df, "doc_id", "text", "`a.b`") == sort_rows(
        (*row, "extra") for row in rows
    )
    for shard_dir in tmp_path.glob("shards/region=*/rack=*/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_job_output_is_independent_of_shuffle_partition_count(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(i, "é" * (i % 9)) for i in range(100, 2000)]
    data_dir = write_corpus(tmp_path, documents=rows)
    assigned_df = jobs.shard_placement(spark, data_dir)
    assert_contiguous_slots(assigned_df)
    assert values(assigned_df, "doc_id", "size", "text_crc32", "law") == sort_rows(
        (
            doc_id,
            len(text_bytes := (text or "").encode()) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        for doc_id, text in rows
    )
    assert set(values(assigned_df.where("shard != grown_shard"), "grown_shard")) == {40}
    with settings(spark, {"spark.sql.shuffle.partitions": "90"}):
        assert values(jobs.shard_placement(spark, data_dir)) == values(assigned_df)


def test_handles_empty_corpus(spark):
    assert values(assign_shards(documents(spark, []), TREE)) == []


@pytest.mark.parametrize(
    "shards",
    [(), (Shard(0, "r", "k", 0.0),), (Shard(0, "r", "k", -1.0),), TREE.shards * 2],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError, match="Shards need"):
        ShardTree(shards)
