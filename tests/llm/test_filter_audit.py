from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from fieldlake.llm import jobs
from fieldlake.llm.expected_sql import FILTER_INTERACTIONS_SQL
from fieldlake.llm.filter_audit import REPEATED_TEXT, audit_filters
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    query_documents,
    write_corpus,
)
from tests.support import make_df, sample_dir, settings, values

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
SHORT_OR_REPEATED = {"S": "size(words) < 2", "R": REPEATED_TEXT}


def failed_filters(doc_id, text, rows):
    words = text.encode().split()
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    docs_by_source = defaultdict(list)
    steps = []
    shapley = Counter()
    for doc_id, text, source in rows:
        docs_by_source[source or ""].append(
            (doc_id, failed_filters(doc_id, text or "", rows))
        )
    for source_key, docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, 1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[1]
                ], [doc for doc in remaining if filter_id not in doc[1]]
                overlap = sum(
                    filter_id in failed for _, failed in already_removed
                ), sum(failed == {filter_id} for _, failed in docs)
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id, _ in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        source_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        *overlap,
                        *removed_per_label,
                    )
                )
                shapley[source_key, filter_id] += len(removed)
                already_removed += removed
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_two_filter_audit_matches_hand_computed_values(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (3, "a b"), (4, "a b"), (5, "a b"), (6, "b c")]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(2, 1, 0), (4, 1, 1), (6, 1, 1)])
    assert values(
        audit_filters(docs_df, labels_df, SHORT_OR_REPEATED, part_column="label")
    ) == [
        ("extra", "RS", 1, 3, 3, 0, 2, 2, 1, 5),
        ("extra", "RS", 2, 2, 1, 1, 1, 0, 0, 3),
        ("extra", "SR", 1, 4, 2, 0, 1, 1, 0, 3),
        ("extra", "SR", 2, 2, 2, 1, 2, 1, 1, 5),
    ]


def test_audit_matches_reference_on_boundary_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(word_list)
        for word_list in (words, words[1:], words[:100] * 2, words[:100] * 2 + ["w0"])
    ]
    texts += [
        "A" + "🙂" * 49,
        "A" + "🙂" * 48,
        "\xa0".join(words),
        "\v".join(words),
        "É" * 9,
        "x" * 300_000,
    ]
    texts += [
        generate_text(rng, 230, rng.choice([30, 10**6]))
        + rng.choice(["", "|", " SHOUT" * 9])
        for _ in range(30)
    ]
    base_rows = [*EDGE_CASE_ROWS, *enumerate(texts + rng.choices(texts, k=30), 100)]
    rows = [(*row, rng.choice(["web", "web", "books", "", None])) for row in base_rows]
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id, _ in rng.choices(base_rows, k=90)
    ]
    result_df = jobs.filter_interactions(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )
    assert values(result_df) == reference_audit(rows, labels)


def test_source_count_is_not_capped_by_cte_recursion_row_limit(spark):
    docs_df = spark.range(300).selectExpr("id AS doc_id", "'a' AS text", "id AS source")
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "100"}):
        assert (
            audit_filters(
                docs_df, make_df(spark, LABELS_SCHEMA, []), SHORT_OR_REPEATED
            ).count()
            == 300 * 4
        )


def test_handles_empty_corpus_and_rejects_invalid_filter_names(spark, tmp_path):
    assert values(jobs.filter_interactions(spark, write_corpus(tmp_path))) == []
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, []), {"short": "true"}
        )


def test_job_matches_reference_sql(spark):
    expected = query_documents(sample_dir("sf0.01"), FILTER_INTERACTIONS_SQL)
    assert (
        values(jobs.filter_interactions(spark, str(sample_dir("sf0.01")))) == expected
    )
