"""Test WARC round trips and check the index against a plain sort. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fuelstats.errors import InputError
from fuelstats.llm import queries, warc
from fuelstats.llm.capture_index import build_capture_histories, merge_runs, url_key
from fuelstats.sources.literal import literal_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

PAGES_SCHEMA = "page_id bigint, url string, captured_at timestamp, html string"
START = datetime(2024, 5, 1, tzinfo=UTC)
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_through_archives(spark, tmp_path, min_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "HTTP/1.1 404",
    ] * 2
    bodies += [random.Random(17).randbytes(1_500_000).hex(), *["<p>hot</p>"] * 30]
    urls = [None, "http://a.example/x y\r\nWARC-Type: forged", "https://b.example/é"]
    rows = [
        (n - 5, urls[n % 3], START if n % 4 else None, body)
        for n, body in enumerate(bodies)
    ]
    pages_df = literal_table(
        spark, [*rows, rows[0], rows[-1], (None, "u", START, "x")], PAGES_SCHEMA
    )
    archive_dir = str(tmp_path / "my archives")
    archives_df = warc.write_archives(
        pages_df.withColumn("original", lit(1)), archive_dir, min_bytes, 2_000
    )
    assert archives_df.count() > 1
    captures_df = warc.read_archives(spark, archive_dir, with_payload=True)
    html_by_page_id = {page_id: html for page_id, _, _, html in rows}
    assert_same_rows(
        collect_rows(captures_df.select(*RECORD_COLUMNS)),
        expected_records(html_by_page_id, min_bytes),
    )

    captures = captures_df.toArrow().to_pylist()
    escaped_url = "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    assert {capture["url"] for capture in captures} == {
        "about:blank",
        escaped_url,
        urls[2],
    }
    assert {capture["captured_at"].timestamp() for capture in captures} == {
        0,
        START.timestamp(),
    }
    for capture in captures:
        payload = (html_by_page_id[capture["page_id"]] or "").encode()
        assert capture["payload"] == (
            payload if capture["record_type"] == "response" else None
        )
        archive_bytes = Path(unquote(urlsplit(capture["archive"]).path)).read_bytes()
        record = gzip.decompress(
            archive_bytes[capture["offset"] :][: capture["length"]]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture['record_type']}\r\n".encode()
        )


def test_archives_all_distinct_captures_with_same_page_id(spark, tmp_path):
    next_day = START + timedelta(days=1)
    rows = [
        (1, "u", START, "a"),
        (1, "u", next_day, "a"),
        (2, "v", START, "a"),
        (2, "v", START, "bb"),
    ]
    warc.write_archives(literal_table(spark, rows * 2, PAGES_SCHEMA), str(tmp_path))
    captures_df = warc.read_archives(spark, str(tmp_path))
    result_df = captures_df.select(
        "page_id", F.day("captured_at"), "payload_bytes", "refers_to"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(1, 1, 1, None), (1, 2, 1, 1), (2, 1, 1, 1), (2, 1, 2, None)],
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda data: data[:-9], "ends inside"),
        (
            lambda data: gzip.compress(gzip.decompress(data).replace(b"body", b"evil")),
            "digest",
        ),
        (lambda data: gzip.compress(gzip.decompress(data) * 2), "not one WARC record"),
    ],
)
def test_rejects_corrupt_archive(spark, tmp_path, damage, message):
    pages_df = literal_table(
        spark, [(1, "http://a.example/", START, "body")], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path))
    with pytest.raises(InputError, match="not empty"):
        warc.write_archives(pages_df, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(damage(archive_path.read_bytes()))
    with pytest.raises(PythonException, match=message):
        warc.read_archives(spark, str(tmp_path)).collect()


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://m.example.com:8080", "com,example,m:8080)/"),
        ("http://[broken", "http://[broken"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("block_captures", [7, 100_000])
def test_histories_are_ordered_and_numbered_across_blocks(spark, block_captures):
    rng = random.Random(18)
    urls = [None, *["http://www.hot.example/", "https://hot.example"] * 10]
    urls += [f"http://site{i}.example/é" for i in range(20)]
    timestamps = [None, *(START + timedelta(days=day) for day in range(9))]
    rows = [
        (n, rng.choice(urls), rng.choice(timestamps), "file", n, "clash")
        for n in range(400)
    ]
    schema = (
        "page_id long, url string, captured_at timestamp, archive string, offset long"
    )
    captures_df = literal_table(
        spark, rows + rows[:3], f"{schema}, visit string"
    ).repartition(5)
    index_rows = (
        build_capture_histories(captures_df, block_captures)
        .orderBy("block", "place")
        .collect()
    )
    sort_keys = [
        (url_key(url or ""), ts.timestamp() if ts else 0, page_id)
        for page_id, url, ts, *_ in rows
    ]
    assert [(row.url_key, row.page_id) for row in index_rows] == [
        (key, page_id) for key, _, page_id in sorted(sort_keys + sort_keys[:3])
    ]
    visit_counts = Counter()
    for row in index_rows:
        visit_counts[row.url_key] += 1
        assert row.visit == visit_counts[row.url_key]
    assert len({row.block for row in index_rows if row.url_key == "example,hot)/"}) > 2


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        warc.write_archives(
            literal_table(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).count()
        == 0
    )
    assert (
        build_capture_histories(
            warc.read_archives(spark, str(tmp_path / "new"))
        ).count()
        == 0
    )
