"""Detect passages from benchmark questions and answers in a corpus using a single Aho-Corasick automaton.

The benchmark and corpus are normalized the same way: A-Z is lowercased and only alphanumeric runs are kept,
so matching ignores case, whitespace and ASCII punctuation. Whole words are compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from fieldlake.llm.arrays import binary_array, lengths_to_bounds, flatten_bytes
from fieldlake.llm.automaton import (
    NO_WORD,
    Automaton,
    Matches,
    build_automaton,
    add_separators,
)
from fieldlake.llm.corpus import make_batch_udf, document_id, whole_text
from fieldlake.llm.words import ALPHANUMERIC_FOLDING, find_word_spans

# The automaton is broadcast and uses about six times the benchmark's text size in each Python worker.
MAX_BENCHMARK_BYTES = 2**26

# Word indices and character offsets into the original text are zero-based. Ends are exclusive.
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class _NormalizedWords:
    """The normalized `words` of a batch of texts, with per-text `bounds` and each word's byte offsets."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self._data, self._byte_bounds = flatten_bytes(texts)
        normalized = self._data.tobytes().translate(ALPHANUMERIC_FOLDING)
        self._starts, self._ends = find_word_spans(normalized, self._byte_bounds)
        self.words = binary_array(
            normalized.translate(None, b" "),
            lengths_to_bounds(self._ends - self._starts),
        )
        self.bounds = np.searchsorted(self._starts, self._byte_bounds)
        self._gaps = self.bounds + np.arange(len(self.bounds))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in the output of `add_separators` to text indices."""
        return self._gaps.searchsorted(positions) - 1

    def by_text(self, text_idx: np.ndarray, values: pa.Array) -> pa.Array:
        """Group `values` into one list per text. Values must already be sorted by `text_idx`."""
        return pa.ListArray.from_arrays(
            pa.array(text_idx.searchsorted(np.arange(len(self.bounds))), pa.int32()),
            values,
        )

    def spans(self, matches: Matches) -> pa.Array:
        """Merge overlapping and adjacent matches into maximal word spans for each text."""
        size = self._gaps[-1] + 1
        n_starts, n_ends = (
            np.bincount(matches.end + 1 - shift, minlength=size)
            for shift in (matches.length, 0)
        )
        start, end = (
            np.flatnonzero(np.diff(np.cumsum(n_starts - n_ends) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        text_idx = self.text_at(start)
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        start = start - text_idx - 1
        end = end - text_idx - 1
        byte_offsets = np.stack(
            [self._byte_bounds[text_idx], self._starts[start], self._ends[end - 1]]
        )
        char_offsets = byte_offsets - continuation_offsets.searchsorted(byte_offsets)
        columns = [
            start - self.bounds[text_idx],
            end - self.bounds[text_idx],
            *(char_offsets[1:] - char_offsets[0]),
        ]
        return self.by_text(
            text_idx, pa.StructArray.from_arrays(columns, fields=_SPAN_TYPE)
        )


class _ContaminationScanner:
    """Scans text arrays with the automaton. `item_ids` is indexed by sequence and `vocabulary` by word id."""

    def __init__(
        self, item_ids: pa.Array, vocabulary: pa.Array, automaton: tuple
    ) -> None:
        self._items = item_ids.dictionary_encode()
        self._vocabulary = vocabulary
        self._automaton = Automaton(*automaton)
        self._item_of_sequence = self._items.indices.fill_null(-1).to_numpy()

    def __call__(self, texts: pa.Array) -> pa.Array:
        batch = _NormalizedWords(texts)
        word_ids = (
            pc.index_in(batch.words, self._vocabulary).fill_null(NO_WORD).to_numpy()
        )
        matches = self._automaton.find(add_separators(word_ids, batch.bounds))
        text_idx, patterns = np.unique(
            [batch.text_at(matches.end), matches.pattern], axis=1
        )
        sequences, counts = self._automaton.owners_of(patterns)
        items = self._item_of_sequence[sequences]
        text_idx, item_idx = np.divmod(
            np.unique((np.repeat(text_idx, counts) << 32 | items)[items >= 0]), 2**32
        )
        item_ids = batch.by_text(text_idx, self._items.dictionary.take(item_idx))
        return pa.StructArray.from_arrays(
            [np.diff(batch.bounds), item_ids, batch.spans(matches)],
            fields=_FINDINGS_TYPE,
        )


def _findings(
    benchmark: DataFrame,
    window: int,
    text_columns: Sequence[str],
    max_benchmark_bytes: int,
) -> Column:
    """Return a column of benchmark matches in `text`. Builds the automaton once, after checking the benchmark size."""
    item_texts = explode(array(*map(whole_text, text_columns))).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), item_texts)
        .where("text != ''")
        .distinct()
    )
    size = (
        items.selectExpr(
            "sum(octet_length(text) + coalesce(octet_length(item_id), 0))"
        ).first()[0]
        or 0
    )
    if size > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes; raise max_benchmark_bytes if workers hold six times that"
        )
    item_ids, texts = items.toArrow().columns
    sequences = _NormalizedWords(texts)
    encoded = sequences.words.dictionary_encode()
    automaton = build_automaton(encoded.indices.to_numpy(), sequences.bounds, window)
    item_ids = item_ids.cast(pa.string()).combine_chunks()
    broadcast_args = benchmark.sparkSession.sparkContext.broadcast(
        (item_ids, encoded.dictionary, tuple(automaton))
    )
    return make_batch_udf(
        lambda: _ContaminationScanner(*broadcast_args.value), _FINDINGS_TYPE
    )(whole_text())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Find spans that match `window` consecutive words of a benchmark item, or all of a shorter item.

    `benchmark` must have `item_id` and the `text_columns`, such as a question and its answer. Windows never
    cross column boundaries. The corpus is scanned once without a shuffle, regardless of benchmark size.

    Returns one row per input row with `doc_id`, `n_words`, `n_hit` (words covered by any match), `item_ids`
    (distinct, sorted as strings) and `spans` (maximal runs of matched words, with `start` and `end` character
    offsets into the original text).

    In either table, null or empty text has no words and long text is not truncated. Items with a null id still
    match but are omitted from `item_ids`, and duplicate items count once. Duplicate rows and null ids in `docs`
    are processed normally, and other columns are ignored. An empty corpus returns no rows, and an empty
    benchmark matches nothing.
    """
    findings = _findings(benchmark, window, text_columns, max_benchmark_bytes)
    return docs.select(document_id(), findings.alias("found")).selectExpr(
        "doc_id",
        "found.n_words",
        "aggregate(found.spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "sort_array(found.item_ids) AS item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, preserving all columns."""
    return docs.where(
        F.size(_findings(benchmark, window, text_columns, max_benchmark_bytes)["spans"])
        == 0
    )
