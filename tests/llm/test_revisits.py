"""Tests for reading WARC files and resolving not-modified revisit records. All records are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import row_multiset, make_df, rows, values
from tripmart.llm.revisits import resolve_revisits
from tripmart.llm.urls import canonicalize_url
from tripmart.llm.warc import read_records

URL = "http://example.com/a"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_warc_record(
    record_type, record_id, hour, url, http_lines, payload=b"", warc_lines=()
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + payload
    date = (
        "never"
        if hour is None
        else (datetime(2024, 3, 9) + timedelta(hours=hour)).isoformat() + "Z"
    )
    headers = [
        "WARC/1.1",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        *warc_lines,
    ]
    headers += [f"WARC-Target-URI: {url}"] * bool(url) + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, hour, *headers, url=URL, payload=b"page", status=200, warc_lines=()
) -> bytes:
    return make_warc_record(
        "response",
        record_id,
        hour,
        url,
        [f"HTTP/1.1 {status} OK", *headers],
        payload,
        warc_lines,
    )


def make_revisit_record(record_id, hour, *headers, url=URL) -> bytes:
    return make_warc_record(
        "revisit",
        record_id,
        hour,
        url,
        ["HTTP/1.1 304 Not Modified", *headers],
        warc_lines=[PROFILE],
    )


def run_resolve_revisits(spark, records):
    extra_columns = {
        name: F.lit("extra") for name in ("url", "key", "block", "headers")
    }
    return resolve_revisits(
        spark.createDataFrame(
            [(record,) for record in records], "record binary"
        ).withColumns(extra_columns)
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User:pw@Example.COM.:80": "http://example.com/",
        "<https://example.com:443/A/./b/../c/..#top>": "https://example.com/A/",
        "https://example.com:80/%7euser/%2f%c3%a9%": "https://example.com:80/~user/%2F%C3%A9%",
        "http://example.com/?b=2&utm_source=x&&a=1": "http://example.com/?a=1&b=2",
        "http://[::1]:8080/../x?gclid=1": "http://[::1]:8080/x",
        "dns:example.com": "dns:example.com",
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], {"url": "string"})
    assert dict(rows(urls_df.select("url", canonicalize_url(F.col("url"))))) == expected


def test_restores_payload_and_merges_only_allowed_headers(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nend"
    original_headers = [
        'ETag: "1"',
        "Content-Length: 7",
        "Set-Cookie: old",
        "Server: a",
        "X-Hop: kept",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Set-Cookie: x",
        "Set-Cookie: y;\r\n z",
    ]
    revisit_headers += ["Connection: X-Hop", "X-Hop: no"]
    records = [
        make_response_record("r", 0, *original_headers, payload=payload),
        make_revisit_record("v", 1, *revisit_headers, url="HTTP://example.com:80/a#x"),
    ]
    (row,) = run_resolve_revisits(spark, records).collect()
    assert (row.url, row.outcome, row.original_id, row.payload) == (
        URL,
        "resolved",
        "r",
        payload,
    )
    assert [": ".join(field) for field in row.headers] == [
        *("content-length: 7", "server: a", "x-hop: kept"),
        *('etag: W/"1"', "set-cookie: x", "set-cookie: y; z"),
    ]


def test_handles_validators_timestamp_ties_and_malformed_records(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    responses = [
        make_response_record("old", 0, 'ETag: "0"'),
        *[make_response_record("new-b", 30, 'ETag: W/"1"', last_modified, payload=b"")]
        * 2,
        make_response_record("new-a", 30, 'ETag: "other"'),
        make_response_record("error", 31, 'ETag: W/"1"', status=500),
        make_response_record(
            "cut", 32, 'ETag: W/"1"', warc_lines=["WARC-Truncated: length"]
        ),
        *(
            None,
            b"",
            b"\xff no record",
            make_warc_record("request", "q", 33, URL, ["GET /a HTTP/1.1"]),
        ),
    ]
    cases = [
        (
            make_revisit_record("same time", 0, 'ETag: "0"'),
            ("no_earlier_response", None, None),
        ),
        (
            make_revisit_record("next day", 30, 'ETag: "0"'),
            ("resolved", "old", b"page"),
        ),
        *[(make_revisit_record("weak", 40, 'ETag: W/"1"'), ("resolved", "new-b", b""))]
        * 2,
        (
            make_revisit_record("strong", 40, 'ETag: "1"', last_modified),
            ("validator_mismatch", "new-b", None),
        ),
        (
            make_revisit_record("outdated", 400, 'ETag: "0"'),
            ("validator_mismatch", "new-b", None),
        ),
        (make_revisit_record("dated", 400, last_modified), ("resolved", "new-b", b"")),
        (make_revisit_record("bare", 400), ("no_validator", "new-b", None)),
        (
            make_revisit_record("no date", None, last_modified),
            ("no_earlier_response", None, None),
        ),
        (
            make_revisit_record("no url", 400, last_modified, url=None),
            ("no_earlier_response", None, None),
        ),
    ]
    result_df = run_resolve_revisits(
        spark, responses + [revisit for revisit, _ in cases]
    )
    assert row_multiset(result_df, "outcome", "original_id", "payload") == Counter(
        expected for _, expected in cases
    )
    assert rows(run_resolve_revisits(spark, [])) == []


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(6)
    urls = [URL] * 20 + [f"{URL}{i}" for i in range(40)]
    responses, revisits = (
        [(rng.randrange(200), f"{i:03d}", rng.choice(urls)) for i in range(250)]
        for _ in range(2)
    )
    records = [
        make_response_record(record_id, hour, url=url)
        for hour, record_id, url in responses
    ]
    records += [
        make_revisit_record(record_id, hour, url=url)
        for hour, record_id, url in revisits
    ]
    expected = {
        record_id: max(
            (resp for resp in responses if resp[2] == url and resp[0] < hour),
            default=(0, None),
        )[1]
        for hour, record_id, url in revisits
    }
    assert (
        dict(rows(run_resolve_revisits(spark, records), "record_id", "original_id"))
        == expected
    )


def test_reads_plain_and_gzipped_files_and_raises_on_truncated_file(spark, tmp_path):
    records = [
        make_response_record("a", 0, payload=b"WARC/1.1\r\n\r\n" * 300_000),
        make_revisit_record("b", 1),
        make_response_record("c", 2),
    ]
    (tmp_path / "first crawl.warc").write_bytes(b"".join(records))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert Counter(values(read_records(spark, str(tmp_path)), "record")) == Counter(
        records * 2
    )
    (tmp_path / "third.warc").write_bytes(records[0][:500])
    with pytest.raises(PythonException, match="cut short"):
        read_records(spark, str(tmp_path)).count()
