"""Small test corpora and helpers. All texts, including the malformed and adversarial ones, are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row key block bucket slot shard kept keep_id text_hash score found node group component signature
              n_tokens token_ids n_words label features encoded place rows a.b""".split()

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

_EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "The",
        "s",
        "re",
        "ll",
        "7",
        "42",
        "'",
        "'s",
        ".",
        "!?",
        "_",
        "<|endoftext|>",
        "<|",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\v", "\x00", "\x1c", "\x7f"),
    *("\x85", "\xa0", "\u1680", "\u2009", "\u205f", "\u3000"),
    *("é", "ß", "©", "\u0301", "中文", "一", "–", "٣", "½", "🙂", "\u200b"),
]
edge_case_texts = strategies.lists(
    strategies.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    syllables = "ka lo mi ren tu sha ve dor in ep".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


LONG_TEXT = generate_text(random.Random(0), 400_000)

# Covers nulls, empty and whitespace-only texts, a text longer than any slice, and duplicate texts, rows and ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "One two, THREE four\nfive six."),
    (5, "One two, THREE four\nfive six."),
    (5, "the same id with another text"),
    (6, "One two, THREE four\nfive six."),
    (None, "a row without an id"),
    (None, "One"),
    (-7, "Émile 中文 🙂 \x00 <|endoftext|> it's"),
    (2**62, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort expected rows in the same order as `tests.support.values`, with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def query_documents(corpus_dir: Path | str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        return sort_rows(connection.sql(sql).fetchall())


def read_document_rows(corpus_dir: Path) -> list[tuple]:
    """Return the (doc_id, text) of every document in a corpus directory."""
    return list(
        zip(
            *pq.read_table(corpus_dir / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task at the end of its first attempt to force a retry."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
