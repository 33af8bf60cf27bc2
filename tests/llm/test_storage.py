"""Tests for reading and writing through a caller-provided filesystem."""

from __future__ import annotations

from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from fieldlake.llm.packing import PackingConfig, pack_documents, read_sequences
from fieldlake.llm.warc import WarcCollection, write_collection
from tests.support import make_df, values


def make_filesystem_resolver(root_dir):
    return lambda location: (
        SubTreeFileSystem(root_dir, LocalFileSystem()),
        location.partition("/named/")[2],
    )


def test_archives_round_trip_through_custom_filesystem(spark, tmp_path):
    pages_df = make_df(
        spark,
        "page_id LONG, url STRING, html STRING",
        [(1, "http://example.org/", "<p>one</p>")],
    )
    resolver = make_filesystem_resolver(f"{tmp_path}/actual")
    written_collection = write_collection(
        pages_df, f"{tmp_path}/named", locate=resolver
    )
    assert [path.parent for path in tmp_path.rglob("*.warc.gz")] == [
        tmp_path / "actual" / "archives"
    ]
    for collection in (
        written_collection,
        WarcCollection.at(spark, f"{tmp_path}/named", resolver),
    ):
        assert values(collection.records(), "page_id", "payload") == [
            (1, b"<p>one</p>")
        ]


def test_shards_round_trip_through_custom_filesystem(
    spark, tmp_path, ranks, plain_encoder
):
    docs_df = make_df(spark, "doc_id LONG, text STRING", [(1, "two words")])
    config = PackingConfig(ranks, 4)
    resolver = make_filesystem_resolver(f"{tmp_path}/actual")
    manifest_df = pack_documents(docs_df, config, f"{tmp_path}/named", locate=resolver)
    assert {path.parent for path in tmp_path.rglob("*.np?")} == {
        tmp_path / "actual" / "shards"
    }
    padded_ids = [
        *plain_encoder.encode_ordinary("two words"),
        config.end_id,
        config.end_id,
    ]
    assert values(read_sequences(manifest_df, locate=resolver), "input_ids") == [
        padded_ids
    ]
