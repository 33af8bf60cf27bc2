"""Build a globally sorted capture index by an external k-way merge of the sorted runs from archive writers.

A run is a sorted list of index lines, stored in pages. Spark range-partitions the lines into roughly equal
ranges, and each task merges its range of every run with a loser tree (Knuth, "The Art of Computer Programming",
5.4.1). A range boundary may fall within one URL's captures, so even heavily skewed URLs are split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    posexplode,
    size,
    spark_partition_id,
    split,
    struct,
)

from fieldlake.folders import materialize
from fieldlake.llm.corpus import broadcast_if_small, count_partitions

Item = TypeVar("Item")

# Target number of index lines per merge task.
RANGE_LINES = 250_000

_PAGE_LINES = 4096

RUN_PAGES_SCHEMA = pa.schema(
    {"run": pa.string(), "page": pa.int32(), "lines": pa.list_(pa.string())}
)


def format_index_line(
    url_key: str,
    timestamp: str,
    page_id: int | None,
    file: str,
    offset: int,
    length: int,
) -> str:
    """Format a capture's index line. Lines sort lexicographically by URL key, timestamp and page id (nulls first)."""
    page_key = "-" if page_id is None else f"{page_id + 2**63:016x}"
    return f"{url_key} {timestamp} {page_key} {file} {offset} {length}"


def build_sorted_run(name: str, lines: Iterable[str]) -> pa.RecordBatch:
    """Sort index lines into a run, returned as a record batch with one row per page."""
    lines = sorted(lines)
    pages = [
        lines[start : start + _PAGE_LINES]
        for start in range(0, len(lines), _PAGE_LINES)
    ]
    return pa.record_batch(
        [[name] * len(pages), range(len(pages)), pages], RUN_PAGES_SCHEMA
    )


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per tree level per item. Items must not be None.

    Run `r` is leaf `k + r` of a binary tree, and each internal node stores the run that lost its comparison.
    When the winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _range_partition_runs(runs: DataFrame, n_ranges: int) -> DataFrame:
    """Range-partition the index lines. Within each `range`, lines are grouped by run and keep their run order."""
    lines = runs.select("run", "page", posexplode("lines").alias("place", "line"))
    partitioned = lines.repartitionByRange(n_ranges, "line").sortWithinPartitions(
        "run", "page", "place"
    )
    return partitioned.select(spark_partition_id().alias("range"), "run", "line")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range's runs, numbering the sorted lines within the range and within each URL key."""
    if not (batch_list := list(batches)):
        return
    partition = pa.Table.from_batches(batch_list)
    by_run = groupby(
        zip(partition["run"].to_pylist(), partition["line"].to_pylist()), itemgetter(0)
    )
    lines = list(merge_sorted([[line for _, line in run] for _, run in by_run]))
    by_url_key = groupby(lines, lambda line: line.partition(" ")[0])
    merged = {
        "range": partition["range"],
        "line": lines,
        "position": pa.array(range(len(lines))),
        "capture_no": [
            capture_no
            for _, captures in by_url_key
            for capture_no, _ in enumerate(captures)
        ],
    }
    yield from pa.table(merged).to_batches()


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the preceding lines and how many of them share the last preceding URL key.

    The window functions process only one row per range, regardless of the number of lines.
    """
    stats = merged.groupBy("range").agg(
        count("*").alias("n"), F.max(struct("url_key", "capture_no")).alias("last")
    )
    range_window = Window.orderBy("range")
    url_window = Window.partitionBy("last.url_key").orderBy("range")
    return stats.withColumn(
        "captures", F.sum(col("last.capture_no") + 1).over(url_window)
    ).select(
        "range",
        (F.sum("n").over(range_window) - col("n")).alias("lines_before"),
        lag("last.url_key").over(range_window).alias("key_before"),
        lag("captures").over(range_window).alias("captures_before"),
    )


def merge_runs(
    runs: DataFrame, folder: str, *, range_lines: int = RANGE_LINES
) -> DataFrame:
    """Merge runs (`RUN_PAGES_SCHEMA`) into one sorted index. Intermediate tables are written under `folder`.

    Returns `position` (contiguous from 0), `url_key`, `timestamp` (yyyyMMddHHmmss in UTC), `capture_no`
    (zero-based within each URL key), and the record's `file`, `offset` and `length`.
    """
    n_lines = runs.agg(F.sum(size("lines"))).first()[0] or 0
    n_ranges = max(
        count_partitions(n_lines, range_lines),
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    lines = _range_partition_runs(runs, n_ranges).mapInArrow(
        _merge_range, "range int, line string, position long, capture_no long"
    )
    parsed = lines.withColumn("field", split("line", " ")).selectExpr(
        "range",
        "position",
        "field[0] AS url_key",
        "field[1] AS timestamp",
        "capture_no",
        "field[3] AS file",
        "bigint(field[4]) AS offset",
        "bigint(field[5]) AS length",
    )
    merged = materialize(parsed, folder)
    range_offsets = broadcast_if_small(_compute_range_offsets(merged), n_ranges)
    global_numbering = {
        "position": expr("position + lines_before"),
        "capture_no": expr("capture_no + if(url_key = key_before, captures_before, 0)"),
    }
    return (
        merged.join(range_offsets, "range")
        .withColumns(global_numbering)
        .select(merged.columns[1:])
    )
