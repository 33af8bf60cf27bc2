from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, crc32

from fieldlake.llm import corpus, jobs
from fieldlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fieldlake.llm.expected_sql import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    query_documents,
    sha256,
)
from tests.support import final_plan, sample_dir, values

ROWS = [
    *EDGE_CASE_ROWS,
    (8, "one"),
    (9, "One "),
    (10, LONG_TEXT + "."),
    (11, LONG_TEXT),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {
        text: max((doc_id for doc_id in group if doc_id is not None), default=None)
        for text, group in ids_by_text.items()
    }
    return sort_rows(
        (
            doc_id,
            canonical_ids[text],
            len(group),
            doc_id == canonical_ids[text],
            sha256(text),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    )


def test_groups_edge_case_rows_by_exact_bytes_without_python_udfs(spark):
    result_df = find_exact_duplicates(documents(spark, ROWS)).drop("text_hash")
    assert values(result_df) == reference_exact_dedup(ROWS)
    assert not re.search("Python|Pandas|Arrow", final_plan(result_df))


def test_resolves_hash_collisions_by_chaining(spark, tmp_path):
    rows = [(i, f"text {i % 70}") for i in range(200)]
    result_df = find_exact_duplicates(
        documents(spark, rows),
        str(tmp_path),
        bucket_bytes=1000,
        hash_text=lambda text: crc32(text) % 3,
    )
    assert values(result_df.drop("text_hash")) == reference_exact_dedup(rows)
    chains_df = (
        spark.read.parquet(f"{tmp_path}/entries")
        .groupBy("key")
        .agg(count("*"), F.max("chain_place") + 1)
    )
    assert all(
        n_entries == chain_length > 1
        for _, n_entries, chain_length in values(chains_df)
    )


def test_splits_only_overflowing_buckets_and_spreads_duplicates_across_pages(
    spark, tmp_path
):
    rows = [
        (i, "a third of all rows" if i % 3 == 0 else f"{i:036}") for i in range(3000)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), str(tmp_path), bucket_bytes=3200
    )
    assert values(result_df.drop("text_hash")) == reference_exact_dedup(rows)
    directory = values(spark.read.parquet(f"{tmp_path}/directory"))
    global_depth = max(local_depth for _, _, local_depth, _ in directory)
    assert [slot for slot, *_ in directory] == list(range(2**global_depth))
    assert all(
        bucket == slot - slot % 2 ** (global_depth - local_depth)
        for slot, bucket, local_depth, _ in directory
    )
    assert min(local_depth for _, _, local_depth, _ in directory) < global_depth
    entries_df = spark.read.parquet(f"{tmp_path}/entries")
    assert max(values(entries_df.groupBy("bucket").count(), "count")) <= 32
    multi_page_buckets = {bucket for _, bucket, _, pages in directory if pages > 1}
    assert multi_page_buckets == set(
        values(entries_df.where("group_size = 1000"), "bucket")
    )


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_dedup_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (-7, 2, 3, 4, 5, 6, 8, 9, 10, 2**62, None)
    ]


def test_handles_empty_corpus(spark):
    assert values(drop_exact_duplicates(documents(spark, []))) == []


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert values(jobs.exact_duplicates(spark, str(data_dir))) == query_documents(
        data_dir, EXACT_DUPLICATES_SQL
    )
