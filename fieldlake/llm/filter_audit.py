"""Audit the overlap between document filters by measuring what each removes in every possible ordering.

The texts are scanned once to compute a bitmask (*mask*) of the filters each one fails. Documents are then
counted by `part` and mask, and each group is a *cell*. All metrics are sums over cells, so extra orderings
add no per-document cost. A recursive CTE enumerates the orderings: each level extends every prefix with
each unused filter letter, joins the part's cells, and emits that step's metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    struct,
    unhex,
)

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.text import holds
from fieldlake.llm.corpus import document_id
from fieldlake.operators.joins import join_on, join_aggregates
from fieldlake.operators.reuse import compute_once

# The only cross-row condition: a row with a smaller id, in any part, has the same text.
REPEATED_TEXT = "repeated text"

# Failure condition for each filter, as a SQL predicate over `text` and the `words` array.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": REPEATED_TEXT,
}

# Document categories to count removals for, as SQL predicates over the label columns.
LABEL_CONDITIONS = {"good": "quality = 1", "toxic": "toxic = 1"}

# Output grows factorially: eight filters already produce 322,560 rows per part.
MAX_FILTERS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _evaluate_row_filters(
    docs: DataFrame, conditions: Sequence[str], part: Column
) -> DataFrame:
    """Evaluate the row-level filters, returning `doc_id`, `part`, the text `digest` and the failure `mask`."""
    texts = docs.select(
        document_id(), part.alias("part"), coalesce("text", lit("")).alias("text")
    )
    row_filters = (
        (i, condition)
        for i, condition in enumerate(conditions)
        if condition != REPEATED_TEXT
    )
    mask = sum(
        (holds(expr(condition)).cast("int") * 2**i for i, condition in row_filters),
        lit(0),
    )
    tokenized = compute_once(
        texts, words=regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    return tokenized.select(
        "doc_id", "part", unhex(sha2("text", 256)).alias("digest"), mask.alias("mask")
    )


def _flag_duplicates(rows: DataFrame, duplicate_bits: int) -> DataFrame:
    """Set `duplicate_bits` in the mask of every row that does not have the smallest id for its text.

    Including `doc_id` in the join key avoids skew from heavily duplicated texts.
    """
    first_ids = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_first")
    )
    flagged = join_on(rows, first_ids, ["digest", "doc_id"], "left", blanks_match=True)
    return flagged.withColumn(
        "mask", expr(f"if(is_first, mask, mask | {duplicate_bits})")
    )


def count_by_mask(
    docs: DataFrame,
    labels: DataFrame,
    conditions: Sequence[str],
    kinds: Mapping[str, str],
    part: Column,
    folder: str,
) -> DataFrame:
    """Count `documents` by `part` and `mask`, with an additional count column for each category in `kinds`."""
    rows = materialize(_evaluate_row_filters(docs, conditions, part), folder)
    if duplicate_bits := sum(
        2**i for i, condition in enumerate(conditions) if condition == REPEATED_TEXT
    ):
        rows = _flag_duplicates(rows, duplicate_bits)
    if kinds:
        flags = labels.select(
            document_id(),
            *(expr(condition).alias(kind) for kind, condition in kinds.items()),
        )
        rows = join_aggregates(
            rows, flags, ["doc_id"], **{kind: F.max(kind) for kind in kinds}
        )
    counts = [
        count("*").alias("documents"),
        *(count_if(kind).alias(kind) for kind in kinds),
    ]
    return rows.groupBy("part", "mask").agg(*counts)


def _step_metrics_sql(kinds: Sequence[str]) -> dict[str, str]:
    """Build the SQL metric expressions for the step that applies filter `bit` after the filters in `applied`."""

    def sum_if(field: str, condition: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{field}, 0))"

    fails_filter = "(cell.mask & bit) != 0"
    already_removed = "(cell.mask & earlier.applied) != 0"
    return {
        "kept": sum_if("documents", f"NOT {fails_filter} AND NOT {already_removed}"),
        "removed": sum_if("documents", f"{fails_filter} AND NOT {already_removed}"),
        "redundant": sum_if("documents", f"{fails_filter} AND {already_removed}"),
        "unique_fails": sum_if("documents", "cell.mask = bit"),
        **{
            f"{kind}_lost": sum_if(kind, f"{fails_filter} AND NOT {already_removed}")
            for kind in kinds
        },
    }


def compute_prefix_metrics(
    mask_counts: DataFrame, letters: Sequence[str], kinds: Sequence[str], folder: str
) -> DataFrame:
    """Compute the last step's metrics for each `part` and ordering `prefix`, from the output of `count_by_mask`."""
    metrics = _step_metrics_sql(kinds)
    # The collected list is bounded: each part has at most one cell per subset of the filters.
    cells_by_part = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "documents", *kinds)).alias("cells")
    )
    # Without LIMIT ALL, Spark aborts a recursive CTE after one million rows.
    query = f"""
        WITH RECURSIVE steps (part, prefix, applied, {", ".join(metrics)}) AS (
            SELECT part, '', 0, {", ".join(["BIGINT(NULL)"] * len(metrics))} FROM {{parts}}
            UNION ALL
            SELECT earlier.part, prefix || letter, earlier.applied | bit, {", ".join(metrics.values())}
            FROM steps AS earlier JOIN {{parts}} AS counted ON earlier.part = counted.part
            LATERAL VIEW inline(array({", ".join(f"('{letter}', {2**i})" for i, letter in enumerate(letters))}))
                AS letter, bit
            WHERE (earlier.applied & bit) = 0
        )
        SELECT * FROM steps LIMIT ALL"""
    steps = mask_counts.sparkSession.sql(
        query, parts=materialize(cells_by_part, folder)
    )
    return materialize(steps.where("applied != 0").drop("applied"), folder)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    *,
    kinds: Mapping[str, str] = LABEL_CONDITIONS,
    part_column: str = "source",
) -> DataFrame:
    """Return document counts for every `part`, `filter_order` and `step`, including zero counts.

    The counts are `kept` (remaining after the step), `removed` (dropped by the step), `redundant` (failing its
    filter but already removed), `unique_fails` (failing only its filter), `<kind>_lost` (dropped by the step,
    per category) and `shapley` (the filter's removals summed over all orderings, which equals its Shapley
    value times the number of orderings).

    Words are split on ASCII whitespace, and long text is not truncated. A null text or part is treated as
    empty. Rows with the same id and text are each counted and do not trigger `REPEATED_TEXT` for each other.
    Null ids sort last and have no label. An id with multiple labels belongs to every category that any of them
    matches. Other columns are ignored, and empty input returns no rows.

    Args:
        filters: maps each letter to a failure condition: SQL over `text` and `words`, or `REPEATED_TEXT`.
    """
    letters = list(filters)
    if not 0 < len(letters) <= MAX_FILTERS or not all(
        len(letter) == 1 and letter.isalpha() for letter in letters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter")
    part = coalesce(col(part_column).cast("string"), lit(""))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        mask_counts = count_by_mask(
            docs, labels, list(filters.values()), kinds, part, scratch_dir
        )
        steps = compute_prefix_metrics(mask_counts, letters, list(kinds), scratch_dir)
        orderings = steps.where(length("prefix") == len(letters)).selectExpr(
            "part",
            "prefix AS filter_order",
            f"explode(sequence(1, {len(letters)})) AS step",
        )
        step_metrics = orderings.withColumn(
            "prefix", left("filter_order", "step")
        ).join(steps, ["part", "prefix"])
        shapley = F.sum("removed").over(
            Window.partitionBy("part", right("prefix", lit(1)))
        )
        return materialize(step_metrics.withColumn("shapley", shapley).drop("prefix"))
