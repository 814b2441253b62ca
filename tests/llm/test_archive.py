"""Exact round-trip tests for WARC files and the content-addressed archive."""

import gzip
import io
from base64 import b32encode
from collections import Counter
from dataclasses import replace
from hashlib import sha1

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from shopgrade.llm.archive import (
    ArchiveTables,
    archive_pages,
    archive_records,
    index_pages,
)
from shopgrade.llm.runs import run_archive_indexing
from shopgrade.llm.warc import header_field, parse_records, read_warc, write_warc
from tests.helpers import assert_same_rows, make_df, parse_utc, collect_sorted_tuples
from tests.llm.corpus import read_table_rows, with_conflicting_columns

PAGE_COLUMNS = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nX-Odd:  \xff spaced \r\n\r\n"


def make_warc_record(
    record_type, block, content_type=b"application/http;msgtype=response"
):
    header_template = (
        b"WARC/1.0\r\nwarc-type:%b\r\nCONTENT-TYPE: %b\r\ncontent-length:  %d\r\n\r\n"
    )
    return (
        header_template % (record_type, content_type, len(block)) + block + b"\r\n\r\n"
    )


# Synthetic records that mimic the output of a third-party crawler.
EXTERNAL_RECORDS = [
    make_warc_record(b"warcinfo", b"software: none\r\n", b"application/warc-fields"),
    make_warc_record(b"request", b"GET / HTTP/1.1\r\n\r\n"),
    make_warc_record(b"response", HTTP_HEADERS + bytes(range(256))),
    make_warc_record(b"resource", bytes(range(256)), b"image/png"),
    *[
        make_warc_record(
            b"response", HTTP_HEADERS + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
        )
    ]
    * 3,
]


def expected_index(pages):
    first_id_by_payload = {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"])
    ):
        payload = (page["html"] or "").encode()
        yield {
            "page_id": page["page_id"],
            "payload_bytes": len(payload),
            "payload_digest": b32encode(sha1(payload).digest()).decode(),
            "record_type": "revisit" if payload in first_id_by_payload else "response",
            "refers_to": first_id_by_payload.get(payload),
        }
        first_id_by_payload.setdefault(payload, page["page_id"])


def test_external_records_are_restored_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b.warc").write_bytes(b"".join(EXTERNAL_RECORDS[:2]))
    (tmp_path / "in/c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS[2:]))
    )
    archive_records(read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive"))
    archive = ArchiveTables.open(spark, str(tmp_path / "archive"))
    assert archive.payloads.count() == 3

    write_warc(archive.records(), str(tmp_path / "out"))
    written = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert len(written) == sum(map(len, EXTERNAL_RECORDS))
    assert {
        original: written.count(original) for original in EXTERNAL_RECORDS
    } == Counter(EXTERNAL_RECORDS)

    for corrupt_df in (
        archive.payloads.withColumn("payload", lit(b"altered")),
        archive.payloads.limit(2),
    ):
        with pytest.raises(SparkRuntimeException, match="lost the payload"):
            replace(archive, payloads=corrupt_df).records().collect()


@pytest.mark.parametrize(
    "content",
    [EXTERNAL_RECORDS[2][:-30], b"<html>", b"WARC/1.0\r\nWARC-Type: response\r\n"],
)
def test_malformed_file_raises_error(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(content)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The first URL is a synthetic header injection attempt.
    pages = [(5, "http://a.example/ x\r\nWARC-Type: revisit", "é" * 700_000)]
    pages += [(4, None, None), (6, "", ""), (None, "u", "<p>")]
    pages += [
        (page_id, f"http://b.example/{page_id}", "<p>") for page_id in range(300, 7, -1)
    ]
    pages += pages[:2]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_COLUMNS, pages)).withColumn(
        "payload", lit(1)
    )
    archive = archive_pages(
        pages_df, str(tmp_path / "archive"), parse_utc("2024-03-01")
    )
    write_warc(archive.records(), str(tmp_path / "files"))
    index_df = index_pages(read_warc(spark, str(tmp_path / "files")))

    assert archive.payloads.count() == 2
    assert_same_rows(
        index_df.drop("url"),
        expected_index(
            {"page_id": page_id, "html": html} for page_id, _, html in pages
        ),
    )
    expected_urls = [("about:blank",)] * 3 + [
        ("http://a.example/%20x%0D%0AWARC-Type:%20revisit",)
    ] * 2
    assert collect_sorted_tuples(index_df.filter("page_id < 7"), "url") == expected_urls


def test_each_duplicate_row_gets_a_unique_revisit_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shopgrade.llm.archive._REPEATS_PER_BATCH", 4)
    pages_df = make_df(spark, PAGE_COLUMNS, [(1, "http://a.example/", "<p>")] * 10)
    records_df = archive_pages(
        pages_df, str(tmp_path / "archive"), parse_utc("2024-03-01")
    ).records()
    record_types, record_ids = zip(
        *records_df.select(
            header_field("WARC-Type"), header_field("WARC-Record-ID")
        ).collect(),
        strict=True,
    )
    assert Counter(record_types) == {"response": 1, "revisit": 9}
    assert len(set(record_ids)) == 10


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive = archive_pages(
        make_df(spark, PAGE_COLUMNS, []),
        str(tmp_path / "archive"),
        parse_utc("2024-03-01"),
    )
    write_warc(archive.records(), str(tmp_path / "files"))
    assert index_pages(read_warc(spark, str(tmp_path / "files"))).isEmpty()


def test_sample_pages_round_trip(spark, data_dir):
    assert_same_rows(
        run_archive_indexing(spark, data_dir).drop("url"),
        expected_index(read_table_rows(data_dir, "pages")),
    )
