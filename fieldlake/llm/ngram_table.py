"""Stupid Backoff language model stored as a table of n-gram counts that can be reused to score other corpora.

See Brants et al., "Large Language Models in Machine Translation", 2007. Counting and scoring use only joins and
aggregations. N-grams are keyed by `order` and their full 64-bit hash. The order-0 row holds the total word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count_if,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    nvl2,
    regexp_extract_all,
    translate,
    try_divide,
    when,
    xxhash64,
)

from fieldlake.folders import materialize, scratch_folder, write_and_reload
from fieldlake.llm.corpus import document_id, whole_text
from fieldlake.operators.joins import join_on
from fieldlake.operators.reuse import compute_once

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def validate_model_params(order: int, backoff: float = 1) -> None:
    """Raise `ValueError` if the n-gram order or backoff factor is out of range."""
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1"
        )


def with_perplexity(scores: DataFrame) -> DataFrame:
    """Add a `perplexity` column computed from `log10_score` and `n_words`. It is null when `n_words` is 0."""
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def ngram_key(words: Column) -> Column:
    """Hash an array of lowercase words into the `key` used to look up its count."""
    return xxhash64(array_join(words, " "))


def _with_words(docs: DataFrame) -> DataFrame:
    lower_cased = translate(whole_text(), _UPPER_CASE, _UPPER_CASE.lower())
    return compute_once(
        docs, words=regexp_extract_all(lower_cased, lit(_WORD_PATTERN), 0)
    ).drop("text")


def _explode_ngrams(tokenized: DataFrame, order: int) -> DataFrame:
    """Return one row per n-gram with its `order`, `key` and `place` (the 1-based position of its last word)."""
    positions = tokenized.where("size(words) > 0").withColumn(
        "place", expr("explode(sequence(1, size(words)))")
    )
    ngrams = positions.withColumn(
        "order", expr(f"explode(sequence(1, least(place, {order})))")
    )
    return ngrams.withColumn(
        "key", ngram_key(expr("slice(words, place - order + 1, order)"))
    ).drop("words")


def count_ngrams(corpus: DataFrame, folder: str, order: int = 3) -> DataFrame:
    """Write `order`, `key` and `count` of all n-grams up to `order` to a new Parquet folder, and return that table.

    Map-side aggregation keeps frequent n-grams from becoming hot keys. N-grams are not pruned and never span
    documents. The output files are hash-partitioned and sorted. Duplicate rows are each counted.
    """
    validate_model_params(order)
    ngrams = _explode_ngrams(_with_words(corpus.select("text")), order)
    count_keys = ngrams.selectExpr(
        "inline(slice(array((order, key), (0 AS order, 0L AS key)), 1, if(order = 1, 2, 1)))"
    )
    return write_and_reload(
        count_keys.groupBy("order", "key").count().sortWithinPartitions("order", "key"),
        folder,
    )


def score_with_counts(
    docs: DataFrame, counts: DataFrame, *, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Score documents against precomputed counts, returning the same rows as `backoff.compute_backoff_scores`.

    `counts` must have been built by `count_ngrams` with at least this `order`.
    """
    validate_model_params(order, backoff)
    n_corpus_words = counts.where("order = 0").agg(F.sum("count")).first()[0] or 0
    ngram_counts = [
        expr(f"max(if(order = {n} AND NOT is_context, count, NULL)) AS seen{n}")
        for n in range(1, order + 1)
    ]
    context_counts = [
        expr(f"max(if(order = {n} AND is_context, count, NULL)) AS context{n + 1}")
        for n in range(1, order)
    ]
    score = when(col("seen1") > 0, col("seen1") / n_corpus_words).otherwise(
        backoff / (n_corpus_words + 1)
    )
    for n in range(2, order + 1):
        count = col(f"seen{n}")
        factor = nvl2(f"seen{n}", lit(backoff), lit(1))
        score = when(count > 0, count / col(f"context{n}")).otherwise(factor * score)
    with scratch_folder(docs.sparkSession) as scratch:
        with_row_ids = docs.select(
            document_id(), "text", monotonically_increasing_id().alias("row")
        )
        rows = materialize(with_row_ids, scratch)
        joined = join_on(
            _explode_ngrams(_with_words(rows.drop("doc_id")), order),
            counts,
            ["order", "key"],
            "left",
        ).fillna(0)
        # The n-gram that ends at a word is also the context of the next word.
        stacked = joined.selectExpr(
            "*", "stack(2, place, false, place + 1, true) AS (word, is_context)"
        )
        word_stats = (
            stacked.groupBy("row", "word")
            .agg(*ngram_counts, *context_counts)
            .where("seen1 IS NOT NULL")
        )
        doc_stats = word_stats.groupBy("row").agg(
            F.count("*").alias("n_words"),
            count_if(
                array_contains(array(*(f"seen{n + 1}" for n in range(order))), 0)
            ).alias("n_backed_off"),
            count_if(col("seen1") == 0).alias("n_unknown"),
            F.sum(log10(score)).alias("log10_score"),
        )
        scores = (
            rows.select("doc_id", "row")
            .join(doc_stats, "row", "left")
            .fillna(0, doc_stats.columns)
            .drop("row")
        )
        return materialize(with_perplexity(scores))
