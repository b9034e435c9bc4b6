"""Write pages to WARC archives with payload deduplication, and read archives back.

All I/O uses Spark's own writer and reader, so any file system available to the cluster works, and failed or retried
tasks leave no partial output.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.frames import digest, sanitize_text
from cartwake.llm.warc_records import (
    Capture,
    WarcRecord,
    build_warcinfo_record,
    build_page_record,
    read_records,
    sha1_base32,
    split_message,
    url_key,
)
from cartwake.llm.workers import SLICE_SIZE, map_partitions, iter_row_batches
from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.sources.filesystem import find, rename

_SUFFIX = ".warc.gz"
# Glob for Spark's part files. These are complete archives that have not yet been renamed to `.warc.gz`.
_AS_WRITTEN = "part-*.txt"
_RENAMES_AT_ONCE = 32
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD = (
    "page_id long, url string, url_key string, captured_at string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, archive string, offset long, length long, payload binary"
)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as its line separator.

    The last byte is the most significant byte of the uncompressed size. If it is nonzero, an empty member is appended
    first so that the data ends in a zero byte.
    """
    return (member if member.endswith(b"\0") else member + _EMPTY_MEMBER)[:-1]


def _with_original_captures(
    pages: DataFrame, captured_at: Column, min_revisit_bytes: int
) -> DataFrame:
    """Return each page's `capture` and `payload`, plus the `original` capture if the page duplicates another."""
    epoch_micros = F.coalesce(F.unix_micros(captured_at), F.lit(0))
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    warc_date = F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
    capture = F.struct(
        F.col("page_id").alias("page_id"),
        sanitize_text("url").alias("url"),
        warc_date.alias("date"),
    )
    captures = pages.select(
        capture.alias("capture"), sanitize_text("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", digest(F.col("payload")))
    first_captures = (
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr("min(capture) FILTER (WHERE capture.page_id IS NOT NULL) AS first"),
            F.expr("count(*) AS uses"),
        )
    )
    duplicate_digests = broadcast_if_small(
        first_captures.filter("uses > 1").drop("uses")
    )
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("capture.page_id")), F.col("first")
    )
    return lookup_join(captures, duplicate_digests, ["digest"]).select(
        "capture", "payload", original.alias("original")
    )


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Rename part files to `.warc.gz`. Runs concurrently because object stores implement rename as a copy."""

    def rename_archive(name: str) -> None:
        rename(spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{_SUFFIX}")

    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(rename_archive, find(spark, path, f"volume=*/{_AS_WRITTEN}")))


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 1024 * 1024,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files under the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as the
    response and the other pages as revisit records. Duplicate rows with that id are also responses, and a null id is
    never a revisit target. A null `html` becomes an empty payload, and a null or empty `url` becomes `about:blank`.

    `captured_at` is a timestamp expression over `pages`; if omitted or null, the record is dated 1970-01-01. Output
    rolls over to a new archive once the current one reaches `archive_bytes`, but pages are never split or truncated.
    Other columns are ignored, and empty input produces a directory with no archives.
    """

    def serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        volume, offset = -1, archive_bytes
        for row_batch in iter_row_batches(batches):
            lines = []
            for page in row_batch:
                capture = Capture(**page["capture"])
                members = build_page_record(
                    capture,
                    page["payload"],
                    page["original"] and Capture(**page["original"]),
                )
                if offset >= archive_bytes:
                    volume = volume + 1
                    offset = 0
                    members = build_warcinfo_record(capture) + members
                lines.append((volume, offset, _strip_trailing_zero_byte(members)))
                offset += len(members)
            yield lines

    spark = pages.sparkSession
    captured_at = F.lit(None).cast("timestamp") if captured_at is None else captured_at
    captures = _with_original_captures(pages, captured_at, min_revisit_bytes)
    lines_df = map_partitions(
        captures, serialize_records, "volume int, place long, line binary"
    )
    sorted_df = lines_df.sortWithinPartitions("volume", "place").select(
        "volume", F.col("line").cast("string")
    )
    sorted_df.write.partitionBy("volume").text(path, compression="none", lineSep="\0")
    _rename_archives(spark, path)


def _record_to_row(record: WarcRecord, archive_path: str, keep_payload: bool) -> tuple:
    fields = record.fields
    http_headers, payload = split_message(record.block)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    payload_digest = declared_digest if algorithm == "sha1" else None

    def parse_optional_int(text: str | None) -> int | None:
        return int(text) if text else None

    if fields["warc-type"] == "revisit":
        payload_size = parse_optional_int(http_headers.get("content-length"))
        payload = None
    else:
        payload_size = len(payload)
        computed_digest = sha1_base32(payload)
        if payload_digest not in (None, computed_digest):
            raise ValueError(
                f"the payload at byte {record.offset} does not have its digest"
            )
        payload_digest = computed_digest
    uri = fields["warc-target-uri"]
    capture_values = (
        parse_optional_int(fields.get("page-id")),
        uri,
        url_key(uri),
        fields["warc-date"],
    )
    content_values = (
        fields["warc-type"],
        parse_optional_int(fields.get("refers-to-page-id")),
        payload_size,
        payload_digest,
    )
    return (
        *capture_values,
        *content_values,
        archive_path,
        record.offset,
        record.length,
        payload if keep_payload else None,
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc.gz` files under `path` into one row per response or revisit record.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit, `payload` is null and
    `refers_to` is the `page_id` of the original response. `archive`, `offset` and `length` locate the record's gzip
    member. If `payloads` is False, the `payload` column is dropped.

    Each task holds one archive in memory at a time. A corrupt record or digest mismatch fails the job with an error
    naming the file. Part files that an interrupted `write_warc` did not rename are also read.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        files = (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        )
        for archive_path, content in files:
            rows, buffered_bytes = [], 0
            try:
                for record in read_records(memoryview(content.as_buffer())):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(record, archive_path, payloads))
                        buffered_bytes += len(record.block)
                    if buffered_bytes >= SLICE_SIZE:
                        yield rows
                        rows, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{archive_path}: {error}") from error
            yield rows

    glob_pattern = f"{{*{_SUFFIX},{_AS_WRITTEN}}}"
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
        .load(path)
    )
    archives_df = files_df.filter(
        F.col("path").endswith(_SUFFIX) | F.col("path").rlike(r"/volume=\d+/[^/]+$")
    )
    records_df = map_partitions(
        archives_df.select("path", "content"), parse_archives, _RECORD
    )
    records_df = records_df.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )
    return records_df if payloads else records_df.drop("payload")
