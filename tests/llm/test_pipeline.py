from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from tests.support import values

GOOD_TEXTS = {
    doc_id: generate_text(random.Random(doc_id), 60 + doc_id)
    for doc_id in range(100, 160)
}
# Synthetic spam documents.
SPAM_TEXTS = {
    doc_id: "CLICK HERE!!! $$$ " * (doc_id - 190) for doc_id in range(200, 240)
}
LABELS = [(doc_id, int(doc_id in GOOD_TEXTS)) for doc_id in GOOD_TEXTS | SPAM_TEXTS]


def test_each_stage_removes_only_targeted_documents(spark, plain_encoder, tmp_path):
    question = generate_text(random.Random(1), 14)
    injected_texts = {
        300: GOOD_TEXTS[100],
        301: GOOD_TEXTS[101] + " One more.",
        302: f"{generate_text(random.Random(2), 150)} {question}",
    }
    texts = GOOD_TEXTS | SPAM_TEXTS | injected_texts
    data_dir = write_corpus(
        tmp_path, documents=texts.items(), labels=LABELS, benchmark=[(1, question)]
    )
    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages")
    remaining_ids, removed_by_stage = set(texts), {}
    for name, _ in corpus_pipeline.STAGES:
        output_ids = set(
            values(spark.read.parquet(f"{tmp_path}/stages/{name}"), "doc_id")
        )
        remaining_ids, removed_by_stage[name] = output_ids, remaining_ids - output_ids
    assert removed_by_stage == {
        "quality": set(SPAM_TEXTS),
        "exact_dedup": {100},
        "near_dedup": {301},
        "decontamination": {302},
        "byte_bpe": set(),
    }
    assert values(encoded_df, "doc_id", "token_ids", "text") == [
        (doc_id, plain_encoder.encode_ordinary(texts[doc_id]), texts[doc_id])
        for doc_id in sorted(remaining_ids)
    ]


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, "without an id")])
    docs_df = documents(spark, EDGE_CASE_ROWS)
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * 4
    assert [len(EDGE_CASE_ROWS) - df.count() for df in filtered_dfs] == [0, 4, 3, 1]
    assert values(encoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (encoded_df.columns, values(encoded_df)) == (
        ["doc_id", "n_tokens", "token_ids", "text"],
        [],
    )
