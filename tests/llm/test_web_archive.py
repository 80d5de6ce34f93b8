import gzip
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from railtally.llm.capture_index import CaptureIndex, IndexEntry, surt_key, write_index
from railtally.llm.member_files import GzipMemberStore
from railtally.llm.web_archive import WebArchive
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages as (page_id, url, html, ID of the original page if a revisit is expected).
LARGE = "é" * 500
SMALL = "x" * 999
TIED = "y" * 1000
NESTED_WARC_RECORD = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
CASES = [
    (1, "http://example.org/a", LARGE, 30),
    (30, "http://news.example.org/b?y=2&x=1", LARGE, None),
    (4, "https://www.Example.org/a#top", LARGE, 30),
    (None, None, LARGE, 30),
    (30, "http://news.example.org/b?y=2&x=1", "same page, other payload", None),
    (5, "http://example.org/a/b", SMALL, None),
    (6, "http://example.com/", SMALL, None),
    (7, "", None, None),
    (8, "no url\r\nWARC-Type: é", "", None),
    (9, "http://example.org/w", NESTED_WARC_RECORD, None),
    (10, "http://example.org/long", "<p>long</p>" * 300_000, None),
    (12, "http://example.org/t", TIED, None),
    (12, "http://example.org/t", TIED, None),
    (11, "http://example.org/t", TIED, 12),
    *((n, "http://hot.example.net/", f"visit {n}", None) for n in range(100, 160)),
]


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        table(spark, [case[:3] for case in CASES], PAGES_SCHEMA)
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    web_archive = WebArchive(spark, str(tmp_path_factory.mktemp("web") / "my archive"))
    web_archive.write(pages, block_lines=4)
    return web_archive


def test_all_pages_round_trip_through_index(archive, pages):
    actual = archive.fetch_pages(pages).select(
        "page_id", "payload", "record_type", "refers_to"
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in CASES
    )


def test_fetch_urls_returns_exactly_the_matching_captures(spark, archive):
    urls = [
        "EXAMPLE.org:80/a",
        "http://example.org/a",
        "http://hot.example.net",
        "a.a",
        "~",
    ]
    captures = archive.fetch_urls(
        table(spark, [(url,) for url in urls], "url string")
    ).collect()
    assert sorted(row.page_id for row in captures) == [1, 4, *range(100, 160)]


def test_archive_files_are_standard_gzipped_warc(archive):
    records = []
    for (name,) in archive.captures().select("file").distinct().collect():
        with gzip.open(Path(archive.folder) / name) as file:
            while version := file.readline():
                lines = iter(file.readline, b"\r\n")
                headers = dict(
                    re.fullmatch(r"(\S+): (.+)\r\n", x.decode()).groups() for x in lines
                )
                block = file.read(int(headers["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and file.read(4) == b"\r\n\r\n"
                records.append((headers, block))
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    revisits = [record for record in records if record[0]["WARC-Type"] == "revisit"]
    assert sum(headers["WARC-Type"] != "warcinfo" for headers, _ in records) == len(
        CASES
    )
    assert len(revisits) == 4
    for headers, block in revisits:
        original = headers_by_id[headers["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
        assert original["WARC-Type"] == "response" and block.endswith(b"\r\n\r\n")


def test_orphan_files_from_failed_tasks_are_ignored(archive, pages):
    for name in ("warc/lost.warc.gz", "index/lost.cdx.gz"):
        (Path(archive.folder) / name).write_bytes(b"cut off")
    assert archive.fetch_pages(pages).count() == len(CASES)


def test_write_raises_if_archive_exists(archive, pages):
    with pytest.raises(FileExistsError):
        archive.write(pages)


def test_empty_archive_returns_no_pages(spark, pages, tmp_path):
    empty_archive = WebArchive(spark, str(tmp_path))
    empty_archive.write(pages.limit(0))
    assert empty_archive.fetch_pages(pages).collect() == []


def test_surt_key_normalizes_url_and_reverses_host(spark):
    expected_keys = {
        "https://me@WWW.News.example.org:443/A b?y=2&x=1#top": "org,example,news)/a%20b?x=1&y=2",
        "http://example.org:8080": "org,example:8080)/",
        "": ")/",
    }
    actual = (
        spark.range(1).select(*(surt_key(F.lit(url)) for url in expected_keys)).first()
    )
    assert list(actual) == list(expected_keys.values())


def test_search_matches_full_scan_and_reads_few_blocks(
    spark, set_conf, tmp_path, monkeypatch
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    lines = sorted("".join(rng.choices("abé ", k=6)).encode() for _ in range(3000))
    parts_df = write_index(
        table(spark, [(x,) for x in lines], "line binary"), str(tmp_path), 16
    )
    parts = sorted(IndexEntry(*row) for row in parts_df.collect())
    store = GzipMemberStore(str(tmp_path))
    index = CaptureIndex(store, parts)
    assert len(parts) > 1
    for prefix in {b"", b"!", b"\xff", *(line[:n] for line in lines for n in (2, 20))}:
        assert list(index.search(prefix)) == [
            line for line in lines if line.startswith(prefix)
        ]

    read_calls, original_read = [], store.read
    monkeypatch.setattr(
        store, "read", lambda *args: read_calls.append(args) or original_read(*args)
    )
    assert list(CaptureIndex(store, parts).search(lines[1000])) and len(read_calls) <= 4
