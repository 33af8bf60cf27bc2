"""Scores texts with a stupid-backoff n-gram model built from corpus-wide counts.

See Brants et al., "Large Language Models in Machine Translation", 2007. The model is never collected on a
single node: its count table is hash-partitioned and joined to the texts' n-grams. A model of a separate corpus
is a materialized table (`ngram_table`). A corpus scored against itself needs its counts only once, and as Spark
rows they would be many times its size, so they are shuffled as packed columns instead (`key_counts`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlake.folders import scratch_folder
from fieldlake.llm.arrays import concat_ranges, bounds_to_row_indices, row_sums
from fieldlake.llm.corpus import (
    count_partitions,
    assign_text_blocks,
    estimate_text_bytes,
)
from fieldlake.llm.key_counts import join_key_totals
from fieldlake.llm.ngram_table import (
    validate_model_params,
    count_ngrams,
    score_with_counts,
    with_perplexity,
)
from fieldlake.llm.words import (
    ALPHANUMERIC_FOLDING,
    tokenize_and_hash,
    iter_ngram_hashes,
)

# Bytes of text per block. A task needs about 30x this much memory for the block's n-grams.
BLOCK_BYTES = 2**23

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


class _NgramBlock:
    """The n-grams of a block of texts, with their leave-one-out counts over the other texts in the corpus.

    Unigrams and bigrams are counted in the first pass, and each higher order in its own pass. An n-gram can occur
    in another text only if both of its (n-1)-grams do. Most fail that check, and only the rest are looked up.
    Key 0 is reserved for the total word count.
    """

    def __init__(
        self, rows: pa.Table, totals: Sequence[np.ndarray], order: int
    ) -> None:
        words, self.bounds = tokenize_and_hash(
            rows["text"].combine_chunks(), ALPHANUMERIC_FOLDING
        )
        self.text, self.place = bounds_to_row_indices(self.bounds), concat_ranges(
            1, np.diff(self.bounds)
        )
        self._grams = dict(
            enumerate(iter_ngram_hashes(words, min(order, len(totals) + 2)), 1)
        )
        self._totals, self._seen = totals, {}

    def _asked(self, n: int) -> np.ndarray:
        """Return a mask of the words that end a candidate n-gram, i.e. one whose count must be looked up."""
        if n <= 2:
            return self.place >= n
        lower_order_seen = self.seen(n - 1) > 0
        return (self.place >= n) & lower_order_seen & np.roll(lower_order_seen, 1)

    def tally(self, pass_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys for a pass and their counts within this block."""
        candidates = [
            ngrams[self._asked(n)]
            for n, ngrams in self._grams.items()
            if max(n - 2, 0) == pass_idx
        ]
        keys, counts = np.unique(
            np.concatenate([np.zeros(1, np.uint64), *candidates]), return_counts=True
        )
        counts[0] = len(self.text)
        return keys, counts

    def seen(self, n: int) -> np.ndarray:
        """Return how often the n-gram ending at each word occurs in other texts."""
        if n not in self._seen:
            is_candidate = self._asked(n)
            pass_idx = max(n - 2, 0)
            ngrams, ngram_idx = np.unique(
                self._grams[n][is_candidate], return_inverse=True
            )
            corpus_counts = self._totals[pass_idx][
                np.searchsorted(self.tally(pass_idx)[0], ngrams)
            ][ngram_idx]
            doc_ngram_keys = self.text[is_candidate] * len(ngrams) + ngram_idx
            _, doc_ngram_idx, doc_ngram_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            self._seen[n] = np.zeros(len(is_candidate), np.int64)
            self._seen[n][is_candidate] = (
                corpus_counts - doc_ngram_counts[doc_ngram_idx]
            )
        return self._seen[n]


def _count_block_ngrams(
    order: int, rows: pa.Table, *totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _NgramBlock(rows, totals, order).tally(len(totals))


def _score_block(
    order: int, backoff: float, rows: pa.Table, *totals: np.ndarray
) -> pa.Table:
    block = _NgramBlock(rows, totals, order)
    n_words = np.diff(block.bounds)
    counts = block.seen(1)
    unknown = backed_off = counts == 0
    scores = np.where(unknown, backoff, counts) / (
        (totals[0][0] - n_words)[block.text] + unknown
    )
    for n in range(2, order + 1):
        context_counts = np.roll(counts, 1)
        counts = block.seen(n)
        seen = counts > 0
        unseen = (block.place >= n) & (counts == 0)
        scores[unseen] *= backoff
        # A context is at least as frequent as its n-gram, unless there is a hash collision.
        scores[seen] = counts[seen] / np.maximum(context_counts[seen], counts[seen])
        backed_off = backed_off | unseen
    word_metrics = {
        "n_backed_off": backed_off,
        "n_unknown": unknown,
        "log10_score": np.log10(scores),
    }
    doc_metrics = {
        name: row_sums(values, block.bounds) for name, values in word_metrics.items()
    }
    return pa.table({"doc_id": rows["doc_id"], "n_words": n_words, **doc_metrics})


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text against the n-gram counts of `corpus`, or of all other rows in `docs` if it is omitted.

    Words are runs of letters and digits, with A-Z lower-cased. A word's score is the count of the longest
    n-gram ending at it divided by the count of that n-gram's context. An unseen n-gram scores `backoff`
    times the score of the next lower order. An out-of-vocabulary word scores
    `backoff / (words in the corpus + 1)`. N-grams are not pruned and never cross text boundaries.

    Without `corpus`, counts are leave-one-out; otherwise each text would match its own n-grams and nothing
    would back off. Duplicate texts and rows still contribute to each other's counts.

    Returns `doc_id`, `n_words`, `n_backed_off`, `n_unknown`, `log10_score` (summed over the words) and
    `perplexity` for every row. A null, empty or wordless text scores 0 and has a null perplexity. Null ids
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    validate_model_params(order, backoff)
    if corpus is not None:
        with scratch_folder(docs.sparkSession) as folder:
            return score_with_counts(
                docs, count_ngrams(corpus, folder, order), order=order, backoff=backoff
            )
    n_blocks = max(
        count_partitions(estimate_text_bytes(docs), block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    count_fns = [partial(_count_block_ngrams, order)] * max(order - 1, 1)
    score_fn = partial(_score_block, order, backoff)
    return with_perplexity(
        join_key_totals(
            assign_text_blocks(docs, n_blocks),
            count_fns,
            score_fn,
            _SCORES_SCHEMA,
            partitions=n_blocks,
        )
    )
