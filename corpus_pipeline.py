"""Pipeline that filters, deduplicates and tokenizes raw documents for model training.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. The four filter
stages return the retained rows with all columns unchanged. In every stage, null text is treated as empty, long
text is never truncated, null ids are preserved, and empty input produces empty output. `data_dir` is
a corpus directory in the layout that `fieldlake.llm.jobs` expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlake.folders import new_scratch_path, write_and_reload
from fieldlake.llm.byte_bpe import ByteBpe, encode_documents
from fieldlake.llm.corpus import read_table
from fieldlake.llm.decontamination import drop_contaminated
from fieldlake.llm.exact_dedup import drop_exact_duplicates
from fieldlake.llm.jobs import RANK_FILE, train_corpus_quality_model
from fieldlake.llm.near_dedup import drop_near_duplicates
from fieldlake.llm.quality import drop_low_quality
from fieldlake.llm.signatures import SimilarityConfig
from fieldlake.llm.vocabulary import read_ranks, vocabulary_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5.

    The model is trained on the labelled documents in `data_dir`. Identical texts are kept or dropped together.
    """
    return drop_low_quality(docs, train_corpus_quality_model(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Texts that share 80% of their five-word shingles are clustered transitively. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Uncontaminated duplicates are kept.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id`, `n_tokens`, `token_ids` and the decoded `text`."""
    tokenizer = ByteBpe.from_ranks(read_ranks(vocabulary_file(RANK_FILE)))
    encoded_df = encode_documents(docs, tokenizer, offsets=False, round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "string(decoded) AS text",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory named after the stage, and the next stage reads
    it from there. `output_dir` must be a new directory and defaults to a path under `spark.checkpoint.dir`.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs
