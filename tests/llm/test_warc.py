"""Tests for writing, normalising and reading WARC files. Pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.sql.functions import col

from tests.helpers import to_sorted_tuples
from tests.llm.helpers import generate_text, with_clashing_columns
from textscreen.llm import warc
from textscreen.llm.tables import SCHEMAS
from textscreen.operators.frames import create_literal_df

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"X-Note: folded\r\n over two lines\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    bytes(range(256)),
    RECORD_LIKE_PAYLOAD.encode(),
    generate_text(1, 900_000).encode(),
    b"end",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalise(spark, base_dir, files):
    (base_dir / "in 1%").mkdir(exist_ok=True)
    for name, content in files.items():
        (base_dir / "in 1%" / name).write_bytes(content)
    report_df = warc.normalise_archives(
        spark, str(base_dir / "in 1%"), str(base_dir / "out 1%")
    )
    return {row.source.rpartition("/")[2]: row for row in report_df.collect()}


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    files = {
        "whole.warc.gz": gzip.compress(uncompressed, 1),
        "plain.warc": uncompressed,
        "split.warc.gz": gzip.compress(uncompressed[:300])
        + gzip.compress(uncompressed[300:], 1),
    }
    for _ in range(2):
        report = normalise(spark, tmp_path, files)
    assert {(row.records, row.error) for row in report.values()} == {
        (len(RECORDS), None)
    }
    assert len(list((tmp_path / "out 1%").iterdir())) == 2 * len(files)
    for archive in (tmp_path / "out 1%").glob("*.gz"):
        data, index_jsonl = (
            archive.read_bytes(),
            archive.with_suffix(".gz.index.jsonl").read_text(),
        )
        entries = map(json.loads, index_jsonl.splitlines())
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert [zlib.decompress(member, 31) for member in members] == RECORDS
        assert b"".join(members) == data and gzip.decompress(data) == uncompressed

    index_df = warc.read_index(spark, str(tmp_path / "out 1%"))
    selected_df = index_df.where(col("record_id").isin("<urn:test:1>", "<urn:test:4>"))
    assert sorted(
        bytes(row.payload) for row in warc.read_records(selected_df).collect()
    ) == sorted([BLOCKS[1], BLOCKS[4]] * 3)


def test_corrupt_archives_keep_valid_records_and_report_errors(spark, tmp_path):
    valid_prefix = b"".join(RECORDS[:3])
    files = {
        "cut.gz": gzip.compress(valid_prefix + RECORDS[3], 1)[:-5000],
        "short.warc": valid_prefix + RECORDS[1][:-20],
        "header.warc": valid_prefix + RECORDS[1][:30],
        "junk.warc": valid_prefix + b"not a record",
        "length.warc": valid_prefix
        + b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n",
    }
    report = normalise(spark, tmp_path, files)
    assert set(report) == set(files)
    assert all(row.records == 3 and row.error for row in report.values())


def round_trip(spark, base_dir, rows, **options):
    pages_df = with_clashing_columns(create_literal_df(spark, rows, SCHEMAS["pages"]))
    warc.write_archives(pages_df, str(base_dir / "whole"), **options)
    report_df = warc.normalise_archives(
        spark, str(base_dir / "whole"), str(base_dir / "seekable")
    )
    assert not any(row.error for row in report_df.collect())
    records_df = warc.read_records(warc.read_index(spark, str(base_dir / "seekable")))
    id_columns = {
        "page_id": warc.parse_page_id("record_id"),
        "original": warc.parse_page_id("refers_to"),
    }
    return records_df.withColumns(id_columns)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, setting, min_revisit_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        "\U0001f600\xe9\x00",
        RECORD_LIKE_PAYLOAD,
        "<p>" * 900_000,
    ]
    htmls += ["<p>a mass of copies</p>"] * 700
    rows = [(i - 2, f"https://a.example/{i}", html) for i, html in enumerate(htmls)]
    max_id_by_html = {html or "": page_id for page_id, _, html in rows}
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id < max_id_by_html[html or ""] and len(payload) >= min_revisit_bytes:
            expected.append(
                (page_id, url, digest, "revisit", max_id_by_html[html or ""], b"")
            )
        else:
            expected.append((page_id, url, digest, "response", None, payload))
    actual_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=min_revisit_bytes)
    columns = "page_id", "url", "payload_digest", "record_type", "original", "payload"
    assert to_sorted_tuples(actual_df.select(*columns)) == to_sorted_tuples(expected)


def test_handles_nulls_duplicates_and_url_header_injection(spark, tmp_path):
    rows = [
        (None, None, "same"),
        *[(1, "http://a.example/x y\r\nWARC-Type: evil", "same")] * 2,
    ]
    actual_df = round_trip(spark, tmp_path, rows).select(
        "page_id", "url", "record_type"
    )
    escaped_row = (1, "http://a.example/x%20y%0D%0AWARC-Type:%20evil", "response")
    assert to_sorted_tuples(actual_df) == [
        escaped_row,
        escaped_row,
        (None, "about:blank", "response"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.read_index(spark, str(tmp_path)).isEmpty()
    assert round_trip(spark, tmp_path, []).isEmpty()
