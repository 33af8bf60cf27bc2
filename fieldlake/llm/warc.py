"""Write web pages to WARC archives with a sorted capture index, and read them back using that index.

A collection is a folder containing `archives/*.warc.gz`, the writers' sorted `runs`, and the merged `index`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.folders import materialize, qualified, scratch_folder, write_and_reload
from fieldlake.llm.capture_index import (
    RANGE_LINES,
    RUN_PAGES_SCHEMA,
    format_index_line,
    merge_runs,
    build_sorted_run,
)
from fieldlake.llm.corpus import whole_text
from fieldlake.llm.storage import (
    FileSystemResolver,
    by_uri,
    create_file,
    unique_file_name,
    open_file,
)
from fieldlake.llm.warc_records import (
    REVISIT_PROFILE,
    format_record,
    format_http_headers,
    parse_record,
    payload_digest,
    escape_uri,
    url_key,
)

# Roll over to a new archive at this size or record count. The writer sorts each archive's index lines in memory.
ARCHIVE_BYTES = 10**9
ARCHIVE_RECORDS = 200_000

# Records that start in the same chunk of an archive are fetched with a single range request.
_READ_CHUNK_BYTES = 2**20

_EPOCH = datetime(1970, 1, 1)

_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "position": pa.int64(),
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "capture_no": pa.int64(),
    }
)


def _get_capture_metadata(capture: dict) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date."""
    record_id = uuid.UUID(capture["identity"], version=3).urn
    date = (_EPOCH + timedelta(seconds=capture["seconds"])).isoformat()
    return f"<{record_id}>", escape_uri(capture["url"]) or record_id, f"{date}Z"


def _build_page_record(page: dict) -> tuple[bytes, str, str]:
    """Build a page's WARC record and return it with its URL key and index timestamp."""
    (record_id, uri, date), payload, original = (
        _get_capture_metadata(page["capture"]),
        page["payload"],
        page["original"],
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["capture"]["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        reference_headers = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            **dict(zip(reference_headers, _get_capture_metadata(original))),
        }
    block = format_http_headers(len(payload)) + (b"" if original else payload)
    return (
        format_record(fields, block),
        url_key(uri),
        "".join(filter(str.isdigit, date)),
    )


def _build_warcinfo_record(file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: fieldlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archives(
    folder: str,
    locate: FileSystemResolver,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to archives, yielding a sorted index run after each archive is closed."""
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    for first_page in pages:
        file_name = f"{unique_file_name(TaskContext.get().partitionId())}.warc.gz"
        lines = []
        with create_file(f"{folder}/archives/{file_name}", locate) as archive:
            offset = archive.write(_build_warcinfo_record(file_name))
            for page in chain([first_page], pages):
                record, key, timestamp = _build_page_record(page)
                lines.append(
                    format_index_line(
                        key,
                        timestamp,
                        page["capture"]["page_id"],
                        file_name,
                        offset,
                        len(record),
                    )
                )
                offset += archive.write(record)
                if offset >= archive_bytes or len(lines) >= ARCHIVE_RECORDS:
                    break
        yield build_sorted_run(file_name, lines)


def _read_chunk(folder: str, locate: FileSystemResolver, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("offset").to_pylist()
    start = entries[0]["offset"]
    end = entries[-1]["offset"] + entries[-1]["length"]
    records = []
    with open_file(f"{folder}/archives/{entries[0]['file']}", locate) as archive:
        chunk = memoryview(archive.read_at(end - start, start))
    for entry in entries:
        fields, payload = parse_record(
            chunk[entry["offset"] - start :][: entry["length"]]
        )
        is_response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_response and payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        record = {
            "page_id": (
                int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
            ),
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "target_uri": fields["WARC-Target-URI"],
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }
        records.append(entry | record)
    return pa.Table.from_pylist(records, _RECORDS_SCHEMA)


def _with_revisit_targets(
    captures: DataFrame, min_revisit_bytes: int, scratch_dir: str
) -> DataFrame:
    """Add `original`, the capture that a revisit record refers to. It is null for response records."""
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    captures = captures.withColumn("content", sha2("payload", 256))
    candidates = captures.where(octet_length("payload") >= min_revisit_bytes)
    groups = candidates.groupBy("content").agg(
        F.max("capture").alias("original"), count("*").alias("captures")
    )
    # Materialize so Spark has size statistics: if the table is small enough to broadcast, no payloads are shuffled.
    originals = materialize(groups.where("captures > 1").drop("captures"), scratch_dir)
    revisit_target = when(
        col("original.identity") != col("capture.identity"), col("original")
    )
    return captures.join(originals, "content", "left").select(
        "capture", "payload", revisit_target.alias("original")
    )


@dataclass(frozen=True)
class WarcCollection:
    """The WARC archives in `folder` and their capture `index`. See `merge_runs` for the index schema."""

    folder: str
    index: DataFrame
    locate: FileSystemResolver = by_uri

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, locate: FileSystemResolver = by_uri
    ) -> WarcCollection:
        """Load an existing collection written by `write_collection`."""
        return cls(
            qualified(spark, folder), spark.read.parquet(f"{folder}/index"), locate
        )

    def records(self, condition: Column | None = None) -> DataFrame:
        """Read the records whose index entries match `condition` (all by default), verifying payload digests.

        A revisit record has a null `payload`, and its `refers_to_record` is the original response's `record_id`.
        """
        read_chunk = partial(_read_chunk, self.folder, self.locate)
        entries = self.index if condition is None else self.index.where(condition)
        chunks = entries.withColumn(
            "stretch", expr(f"offset div {_READ_CHUNK_BYTES}")
        ).groupBy("file", "stretch")
        return chunks.applyInArrow(
            lambda chunk: read_chunk(chunk), from_arrow_schema(_RECORDS_SCHEMA)
        )

    def history(self, url: str) -> DataFrame:
        """Return all records with the same canonical URL key as `url`, oldest first."""
        return self.records(col("url_key") == url_key(escape_uri(url))).orderBy(
            "capture_no"
        )


def write_collection(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    range_lines: int = RANGE_LINES,
    locate: FileSystemResolver = by_uri,
) -> WarcCollection:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder` and build the capture index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written
    as a response, and the rest as revisit records that refer to it. `captured_at` is each page's capture time;
    if omitted or null, the Unix epoch marks the time as unknown. Ties on URL key and time are broken by page id.
    Tasks resolve the archive file system with `locate`.

    A null `html` is written as an empty payload. A page with a null or empty URL is indexed by its record id. A
    null page id is omitted from the record and sorts lowest. Duplicate rows produce identical records with the
    same record id. Large pages are never split or truncated, even if the archive then exceeds `archive_bytes`.
    Other columns are ignored, and empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    folder = qualified(spark, folder)
    seconds = (
        lit(0) if captured_at is None else coalesce(unix_seconds(captured_at), lit(0))
    )
    payload = coalesce("html", lit("")).cast("binary")
    metadata = (
        col("page_id").cast("long").alias("page_id"),
        whole_text("url").alias("url"),
        seconds.alias("seconds"),
    )
    capture_id = md5(concat(to_json(struct(*metadata)), sha2(payload, 256)))
    captures = pages.select(
        struct(*metadata, capture_id.alias("identity")).alias("capture"),
        payload.alias("payload"),
    )
    with scratch_folder(spark) as scratch_dir:
        resolved_captures = _with_revisit_targets(
            captures, min_revisit_bytes, scratch_dir
        )
        write_partition = partial(_write_archives, folder, locate, archive_bytes)
        sorted_runs = resolved_captures.mapInArrow(
            write_partition, from_arrow_schema(RUN_PAGES_SCHEMA)
        )
        index = merge_runs(
            write_and_reload(sorted_runs, f"{folder}/runs"),
            scratch_dir,
            range_lines=range_lines,
        )
        return WarcCollection(
            folder, write_and_reload(index, f"{folder}/index"), locate
        )
