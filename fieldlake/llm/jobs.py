"""Jobs that run each operator on a whole corpus directory, as functions of `(spark, data_dir)`.

The directory contains `documents.parquet` (`doc_id`, `text`, `source`), `labels.parquet` (`doc_id`, `quality`, `toxic`),
`benchmark.parquet` (`item_id`, `text`) and `pages.parquet` (`page_id`, `url`, `html`). Large outputs are
reported as digests, so that runs are cheap to compare. Files are written under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length

from fieldlake.folders import materialize, new_scratch_path, scratch_folder
from fieldlake.llm.additive_model import AdditiveModel
from fieldlake.llm.alignment import align_tokens, count_links
from fieldlake.llm.backoff import compute_backoff_scores
from fieldlake.llm.byte_bpe import ByteBpe, encode_documents
from fieldlake.llm.corpus import document_id, read_table
from fieldlake.llm.decontamination import find_contamination
from fieldlake.llm.exact_dedup import find_exact_duplicates
from fieldlake.llm.filter_audit import audit_filters
from fieldlake.llm.near_dedup import find_near_duplicates
from fieldlake.llm.packing import PackingConfig, pack_documents, read_sequences
from fieldlake.llm.pieces import PieceModel
from fieldlake.llm.quality import score_quality, train_quality_model
from fieldlake.llm.sharding import ShardTree, assign_shards
from fieldlake.llm.signatures import SimilarityConfig
from fieldlake.llm.simhash import find_simhash_duplicates
from fieldlake.llm.token_counts import MergeRules, count_tokens
from fieldlake.llm.vocabulary import read_ranks, vocabulary_file
from fieldlake.llm.warc import write_collection
from fieldlake.operators.joins import join_aggregates

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score and perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, write them, and read them back."""
    config = PackingConfig(read_ranks(vocabulary_file(RANK_FILE, tokenizer_dir)))
    manifest = pack_documents(
        read_table(spark, data_dir, "documents"),
        config,
        new_scratch_path(spark, "packed"),
    )
    return read_sequences(manifest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report how many documents have identical text and which one is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and characters covered by benchmark 10-grams, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "aggregate(spans, 0L, (characters, span) -> characters + span.end - span.start) AS n_hit_chars",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on a corpus directory, holding out a third of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        train_corpus_quality_model(spark, data_dir),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `TOKEN_LIMIT` tokens."""
    rules = MergeRules.from_json(vocabulary_file(TOKENIZER_FILE, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), rules)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards (2 regions x 4 racks x 5), and its shard after adding one.

    `law` is always `key`: the shard depends only on the id, and rebalancing moves rows only to the new shard.
    `size` is the text's length in bytes plus 16 bytes of framing for the id and length.
    """
    tree = ShardTree.regular(regions=2, racks=4, shards=5)
    text = coalesce("text", lit(""))
    doc_metadata = read_table(spark, data_dir, "documents").select(
        document_id(),
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    assignments = assign_shards(
        materialize(doc_metadata), tree, shuffle_by=doc_metadata.columns
    )
    rebalanced_shard = tree.with_shard("region0", "rack0").place()["shard"]
    return assignments.select(
        *doc_metadata.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return digests of the ids and decoded bytes, and the last token's end offset."""
    vocabulary = ByteBpe.from_ranks(
        read_ranks(vocabulary_file(RANK_FILE, tokenizer_dir))
    )
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(token_ends, -1), 0)) AS n_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking texts whose three-word shingles have a Jaccard similarity of at least 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    ).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each one's payload size and digest, record type and index position."""
    collection = write_collection(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = materialize(
        collection.records()
        .withColumn("stored", octet_length("payload"))
        .drop("payload")
    )
    responses = records.where("record_type = 'response'").withColumn(
        "payload_bytes", col("stored")
    )
    revisits = join_aggregates(
        records.where("record_type = 'revisit'"),
        responses,
        {"refers_to_record": "record_id"},
        payload_bytes=F.max("stored"),
        refers_to=F.max("page_id"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "bigint(payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "position AS index_position",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report how frequent the aligned pairs are."""
    byte_bpe = ByteBpe.from_json(vocabulary_file(TOKENIZER_FILE, tokenizer_dir))
    piece_model = PieceModel.from_file(vocabulary_file(PIECE_FILE, tokenizer_dir))
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        byte_bpe,
        piece_model,
        ("groups", "id_pairs"),
    )
    digest = expr("if(n_groups > 0, sha2(groups, 256), '')")
    with scratch_folder(spark) as scratch_dir:
        link_stats = count_links(
            aligned.withColumn("groups_sha256", digest).drop("groups"), scratch_dir
        ).rows
        return materialize(
            link_stats.select(
                *"doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
            )
        )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents over four-word shingles, and cluster them by linking pairs within Hamming distance 4."""
    clusters = find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what the length, repetition, uppercase, symbol and duplicate filters remove in every order."""
    return audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
