"""Tests that WARC archives store pages losslessly and the capture index is sorted. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwake.llm import queries, warc
from cartwake.llm.capture_index import merge_capture_index, merge_runs
from cartwake.llm.warc import read_warc, write_warc
from cartwake.llm.warc_records import Capture, build_page_record, read_records, url_key
from cartwake.sources.filesystem import rename
from tests.helpers import create_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURES_SCHEMA = "url_key string, captured_at timestamp, page_id bigint"
CONTENT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(rows, min_revisit_bytes=0):
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            {other_id for other_id, _, body in rows if (body or "") == (html or "")}
            - {None},
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if page_id == canonical_id or len(payload) < min_revisit_bytes
            else ("revisit", canonical_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sort_rows(records)


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merge_is_stable_and_matches_heapq(runs):
    mixed_type_runs = [
        [float(item) if run_index % 2 else item for item in run]
        for run_index, run in enumerate(runs)
    ]
    assert list(map(repr, merge_runs(mixed_type_runs))) == list(
        map(repr, heapq.merge(*mixed_type_runs))
    )


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://user@WWW.Example.test:443/A?b=2&a=1#top", "test,example)/a?a=1&b=2"),
        ("http://blog.example.test:8080", "test,example,blog:8080)/"),
        ("http://[::1]/x?", "[::1])/x"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, out, min_revisit_bytes):
    injected_header = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    bodies = [*EDGE_CASE_TEXTS, injected_header, "same", "same", *["often"] * 30]
    urls = [
        None,
        "",
        "http://example.test/a b\r\nWARC-Type: revisit",
        "https://例.test/é",
    ]
    rows = [(i - 3, urls[i % 4], html) for i, html in enumerate(bodies)]
    rows += [rows[5], (None, None, "often"), (None, None, "no id")]
    write_warc(
        with_clashing_columns(
            create_df(spark, PAGES_SCHEMA, rows), "payload", "digest"
        ),
        out,
        None,
        min_revisit_bytes,
    )

    records_df = read_warc(spark, out)
    assert collect_sorted_rows(records_df, *CONTENT_COLUMNS) == expected_records(
        rows, min_revisit_bytes
    )
    stored_payloads = {
        bytes(payload)
        for (payload,) in records_df.filter("record_type = 'response'")
        .select("payload")
        .collect()
    }
    assert stored_payloads == {(html or "").encode() for _, _, html in rows}


def test_archives_are_size_bounded_valid_warc_and_support_random_access(spark, out):
    rows = [
        (page_id, f"http://example.test/{page_id}", generate_prose(page_id % 50, 300))
        for page_id in range(60)
    ]
    rows.append((60, "http://example.test/huge", "x" * (17 << 20)))
    captured_at = F.timestamp_micros(F.col("page_id") + 1_710_037_800_000_000)
    write_warc(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(2),
        out,
        captured_at,
        archive_bytes=8000,
    )

    files = list(Path(out).rglob("*.warc.gz"))
    assert len(files) > 6
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for file in files
    )
    records_df = read_warc(spark, out, payloads=False)
    assert collect_sorted_rows(
        records_df.filter(F.col("captured_at") == captured_at), *CONTENT_COLUMNS
    ) == expected_records(rows)

    def read_headers(row):
        member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        (record,) = read_records(memoryview(member))
        return record.fields

    headers_by_page = {row.page_id: read_headers(row) for row in records_df.collect()}
    assert headers_by_page[51]["warc-refers-to"] == headers_by_page[1]["warc-record-id"]
    assert [headers_by_page[page_id]["warc-date"] for page_id in (0, 1)] == [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.000001Z",
    ]


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda member: member[:-9], "not one whole record"),
        (lambda member: member + b"junk", "damaged"),
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"hello", b"jello")
            ),
            "does not have its digest",
        ),
    ],
)
def test_corrupt_archive_raises_error_with_file_name(
    spark, tmp_path, damage, complaint
):
    member = build_page_record(
        Capture(1, "http://example.test", "2024-01-01T00:00:00Z"), b"hello", None
    )
    (tmp_path / "broken.warc.gz").write_bytes(damage(member))
    with pytest.raises(Exception, match=f"broken.warc.gz: .*{complaint}"):
        read_warc(spark, str(tmp_path)).collect()


def test_failure_during_archive_rename_loses_no_pages(spark, out, monkeypatch):
    def rename_first_volume_only(session, source, target):
        if "/volume=0/" not in source:
            raise OSError("the store is out of reach")
        rename(session, source, target)

    monkeypatch.setattr(warc, "rename", rename_first_volume_only)
    rows = [
        (page_id, f"http://example.test/{page_id}", generate_prose(page_id % 25, 300))
        for page_id in range(30)
    ]
    with pytest.raises(OSError, match="out of reach"):
        write_warc(
            create_df(spark, PAGES_SCHEMA, rows).coalesce(1), out, archive_bytes=8000
        )
    Path(out, "part-notes.txt").write_text("no archive")
    assert collect_sorted_rows(
        read_warc(spark, out), *CONTENT_COLUMNS
    ) == expected_records(rows)


def test_empty_input_returns_empty_index(spark, out):
    write_warc(create_df(spark, PAGES_SCHEMA, []), out)
    assert merge_capture_index(read_warc(spark, out)).collect() == []


def test_capture_numbering_continues_across_ranges_with_skewed_url_key(spark):
    rng = random.Random(0)
    start = datetime(1969, 12, 1, tzinfo=timezone.utc)
    keys = ["hot"] * 12 + [None, "", "a", "a b", "hot/", "é", "🧬", "\uffff"]
    timestamps = [None, *(start + timedelta(days=day) for day in range(60))]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, -2, 0, 7]))
        for _ in range(1500)
    ]
    rows += [("hot", start, 1)] * 500
    captures_df = with_clashing_columns(
        create_df(spark, CAPTURES_SCHEMA, rows), "key", "range", "place", "position"
    ).repartition(7)
    index_df = merge_capture_index(captures_df, range_size=100).orderBy("position")

    normalised_rows = [
        (key or "", captured_at and int(captured_at.timestamp()) * 10**6, page_id)
        for key, captured_at, page_id in rows
    ]
    sorted_rows = sorted(
        normalised_rows, key=lambda row: [(value is not None, value) for value in row]
    )
    capture_counts = Counter()
    expected = [
        (*row, position, capture_counts.update([row[0]]) or capture_counts[row[0]])
        for position, row in enumerate(sorted_rows)
    ]
    columns = [
        "nvl(url_key, '')",
        "unix_micros(captured_at)",
        "page_id",
        "position",
        "capture_no",
    ]
    assert index_df.selectExpr(*columns).collect() == expected


def test_query_indexes_all_sample_pages(spark, sample_dir):
    index_df = queries.page_archive(spark, sample_dir)
    assert collect_sorted_rows(index_df, *CONTENT_COLUMNS) == expected_records(
        [tuple(row.values()) for row in table(sample_dir, "pages")]
    )
    keys = [key for (key,) in index_df.orderBy("position").select("url_key").collect()]
    assert keys == sorted(keys)
