"""Test WARC round trips using the entrepot reader and direct Zstandard decompression."""

import base64
import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException

from entrepot.llm.warc import index_warc, read_warc, write_warc
from entrepot.sources.metadata import create_metadata_df
from tests.llm.corpora import generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
TEMPLATE = (
    "<html><head><title>Example</title></head><nav>"
    + generate_text(0, 100)
    + "</nav><p>{}</p>"
)

# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header.
EDGE_CASE_PAGES = [
    (5, "http://example.org/b", "<p>é😀</p>"),
    (3, "http://example.org/a", "<p>é😀</p>"),
    (3, "http://example.org/a", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (
        0,
        "http://example.org/é x\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (8, "http://example.org/empty", ""),
    (7, "http://example.org/null", None),
    (-9, "http://example.org/long", generate_text(1, 200_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "out"
    rows = [
        (n, f"http://example.org/{n}", TEMPLATE.format(generate_text(n, 30)))
        for n in range(300)
    ]
    write_warc(
        create_metadata_df(spark, rows, PAGE_SCHEMA),
        str(archive_dir),
        datetime(2024, 5, 6, tzinfo=UTC),
    )
    return archive_dir


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, mounted):
    write_warc(
        with_clashing_columns(create_metadata_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)),
        f"{mounted}/out",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    referenced_ids = [3, None, 3, 3, None, 7, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in zip(
            EDGE_CASE_PAGES, referenced_ids, strict=True
        )
    ]
    index_df = index_warc(spark, f"{mounted}/out")
    assert Counter(map(tuple, index_df.select(columns).collect())) == Counter(expected)
    records = read_warc(spark, f"{mounted}/out").collect()
    payloads = sorted(
        row.payload.decode() for row in records if row.payload is not None
    )
    assert payloads == sorted({html or "" for _, _, html in EDGE_CASE_PAGES})
    assert len({row.record_id for row in records}) == len(EDGE_CASE_PAGES)
    urls = {row.url for row in records}
    assert {"about:blank", "http://example.org/é%20x%0D%0AWARC-Type:%20x"} < urls


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        create_metadata_df(spark, EDGE_CASE_PAGES[:7], PAGE_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=1,
    )
    revisits = (
        read_warc(spark, f"{tmp_path}/out").filter("record_type = 'revisit'").collect()
    )
    assert Counter(row.page_id for row in revisits) == Counter([5, 3, None])


def test_record_supports_random_access_with_dictionary_and_offset(spark, archive):
    row = read_warc(spark, str(archive)).filter("page_id = 123").first()
    content = (archive / row.file.rpartition("/")[2]).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    frame = content[row.offset : row.offset + row.length]
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in record
    assert record.endswith(
        TEMPLATE.format(generate_text(123, 30)).encode() + b"\r\n\r\n"
    )
    assert len(frame) < len(zstandard.compress(record)) / 2


@pytest.mark.parametrize(
    "damage", [lambda b: b[:-50], lambda b: b[:-50] + b"oops" + b[-46:]]
)
def test_corrupt_archive_error_includes_file_name(spark, archive, tmp_path, damage):
    (tmp_path / "bad.warc.zst").write_bytes(
        damage(next(archive.glob("*.zst")).read_bytes())
    )
    with pytest.raises(PySparkException, match="bad.warc.zst is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(create_metadata_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    assert index_warc(spark, f"{tmp_path}/out").collect() == []


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(PySparkException, match="already exists"):
        write_warc(create_metadata_df(spark, [], PAGE_SCHEMA), str(archive))
