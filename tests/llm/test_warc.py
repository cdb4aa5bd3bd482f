import gzip
import re
from datetime import UTC, datetime

import pytest

from tests.llm import brute_force
from tests.llm.documents import PAGES_SCHEMA, assert_rows, frame, make_edge_case_pages
from textkin.llm import capture_index, warc_records
from textkin.llm.capture_index import search_index_file, url_to_surt_key
from textkin.llm.warc import WebArchive
from textkin.sources.files import Location

HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:81",
    "example-two.org",
    "example.com",
]
SITE_PAGES = [
    (n, f"http://{HOSTS[n % 5]}/{n % 3}/{n}", f"<p>{n % 70}</p>") for n in range(100)
]
SITE_PAGES += [
    (n, "http://example.net/hot", "<p>not found</p>") for n in range(100, 160)
]


@pytest.fixture
def archive(spark, tmp_path, many_partitions):
    archive = WebArchive(Location(spark, tmp_path))
    archive.write(
        frame(spark, SITE_PAGES, PAGES_SCHEMA),
        datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC),
        block_lines=4,
    )
    return archive


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.Example.org:80/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("https://me@a.b.example.org:8080", "org,example,b,a:8080)/"),
        ("example.org./a b\n", "org,example)/a%20b%0a"),
    ],
)
def test_surt_key_starts_with_reversed_host(url, key):
    assert url_to_surt_key(url) == key


def test_reads_pages_by_exact_url_prefix_and_domain(spark, archive):
    cases = [
        (
            "exact",
            [
                "https://www.example.net/hot",
                SITE_PAGES[7][1],
                SITE_PAGES[7][1],
                "http://missing/",
            ],
            [7, *range(100, 160)],
        ),
        (
            "prefix",
            ["http://example.com/1/", "http://example.com/1/4"],
            range(4, 100, 15),
        ),
        (
            "domain",
            ["http://example.org/any", "http://blog.example.org"],
            [n for n in range(100) if n % 5 < 3],
        ),
    ]
    for scope, urls, page_ids in cases:
        urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
        assert_rows(
            archive.read_pages(urls_df, scope),
            [SITE_PAGES[page_id] for page_id in page_ids],
        )


def test_files_are_standard_gzip_and_lookup_decompresses_one_block(
    archive, tmp_path, monkeypatch
):
    records = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    ).decode()
    assert (
        records.startswith("WARC/1.1\r\nWARC-Type: warcinfo")
        and records.count("WARC-Type: response") == 71
    )
    assert set(re.findall("WARC-Refers-To: (.*)", records)) < set(
        re.findall("WARC-Record-ID: (.*)", records)
    )

    index_files = sorted(tmp_path.rglob("*.cdxj.gz"))
    lines = [
        line
        for file in index_files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    assert (
        len(index_files) > 1
        and len(lines) == len(SITE_PAGES)
        and lines == sorted(lines)
        and " 20250102030405 " in lines[0]
    )

    decompressed_members = []
    key = lines[9].split()[0]
    monkeypatch.setattr(
        capture_index,
        "decompress",
        lambda member: decompressed_members.append(member) or gzip.decompress(member),
    )
    matches = search_index_file(
        f"file:{index_files[0].parent}",
        index_files[0].name.removesuffix(".cdxj.gz"),
        [(key, key + "\0")],
    )
    assert list(matches) == [lines[9]] and len(decompressed_members) == 1


def test_payloads_below_min_size_are_never_revisit_records(spark, tmp_path):
    archive = WebArchive(Location(spark, tmp_path))
    pages_df = frame(spark, make_edge_case_pages(), PAGES_SCHEMA)
    archive.write(pages_df, min_revisit_bytes=1)
    records_df = archive.read(pages_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows(
        records_df, brute_force.web_archive(make_edge_case_pages(), min_revisit_bytes=1)
    )
    assert_rows(
        archive.read_pages(pages_df).drop("url"),
        [(page_id, html or "") for page_id, _, html in make_edge_case_pages()],
    )


def test_rejects_corrupt_record():
    page = warc_records.Page(1, "http://example.org/")
    record = gzip.decompress(
        warc_records.build_capture_record(
            page, b"payload", "2025-01-02T03:04:05Z", page
        )
    )
    # Simulate corruption with an altered payload and a truncated record.
    for corrupt_record in (record.replace(b"\npayload", b"\npaylord"), record[:-3]):
        with pytest.raises(ValueError, match="damaged"):
            warc_records.parse_record(gzip.compress(corrupt_record))
