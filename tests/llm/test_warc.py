"""Tests for WARC archives: lossless round trips, per-record gzip members and corrupt input."""

import gzip
import json
import random
import zlib
from collections import Counter

import pytest

from lexmill.llm import warc
from tests.llm import made_up
from tests.support import read_tree, rows_of, table, write_tree

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:{record_id}\r\n"
    header += f"Note: a\r\n b\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture
def records():
    blocks = [
        b"",
        random.Random(1).randbytes(3_000_000),
        record(99, b"a record within a record"),
    ]
    return [
        record(record_id, block) for record_id, block in enumerate([*blocks, b"last"])
    ]


def test_each_record_is_written_as_gzip_member_at_indexed_offset(
    spark, tmp_path, records
):
    raw_warc = b"".join(records)
    files = {
        "a b.warc.gz": gzip.compress(raw_warc),
        "c.gz": b"".join(map(gzip.compress, records)),
    }
    source = write_tree(tmp_path / "in", files | {"notes": "x"})
    target = tmp_path / "out"
    report_df = warc.normalize_archives(spark, source, str(target))
    assert rows_of(report_df.drop("n_bytes")) == [
        ("a b.warc.gz", 4, None),
        ("c.warc.gz", 4, None),
    ]

    outputs = read_tree(target)
    assert gzip.decompress(outputs["a b.warc.gz"]) == raw_warc
    entries = map(json.loads, outputs["a b.warc.gz" + warc.INDEX_SUFFIX].splitlines())
    members = [
        outputs["a b.warc.gz"][entry["offset"] :][: entry["length"]]
        for entry in entries
    ]
    assert [zlib.decompress(member, 31) for member in members] == records

    warc.normalize_archives(spark, source, str(target))
    assert read_tree(target) == outputs and len(outputs) == 4
    entry_df = warc.read_index(spark, str(target)).filter(
        "uri = 'urn:3' AND archive = 'c.warc.gz'"
    )
    [row] = warc.read_records(entry_df, str(target)).collect()
    assert (row.payload, row.headers["note"], row.http_headers) == (b"last", "a b", {})


def test_recovers_records_preceding_corruption(spark, tmp_path, records):
    # Intentionally corrupted archives.
    files = {
        "cut.gz": gzip.compress(b"".join(records))[:2_000_000],
        "empty.gz": gzip.compress(b""),
        "garbage.gz": gzip.compress(records[0] + records[3] + b"garbage\r\n"),
        "plain.gz": records[0],
        "short.gz": gzip.compress(records[0] + records[3][:-6]),
    }
    source = write_tree(tmp_path / "in", files)
    target = str(tmp_path / "out")
    report = rows_of(warc.normalize_archives(spark, source, target))
    outcomes = [(n_records, error is not None) for _, n_records, _, error in report]
    assert outcomes == [(1, True), (0, False), (2, True), (0, True), (1, True)]
    assert warc.read_records(warc.read_index(spark, target), target).count() == 4
    with pytest.raises(ValueError, match="own folder"):
        warc.normalize_archives(spark, source, source)


def test_pages_round_trip_as_response_and_revisit_records(scattered, tmp_path):
    duplicate_html, short_html = "é" * 50, "x" * 99
    adversarial_html = (
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\U0001f642</p>" * 30_000
    )
    rows = [(n, f"https://pages.example/{n}", duplicate_html) for n in range(10, 70)]
    rows += [
        rows[0],
        (None, None, duplicate_html),
        (1, "a b\r\nPage-ID: 2", adversarial_html),
    ]
    rows += [(2, "u", short_html), (3, "u", short_html), (4, "u", None), (5, "", "")]
    pages_df = made_up.with_conflicting_columns(
        table(scattered, PAGES_SCHEMA, rows).repartition(3), "digest", "original"
    )
    source = str(tmp_path / "whole")
    target = str(tmp_path / "seekable")
    warc.write_archives(pages_df, source)
    warc.normalize_archives(scattered, source, target)
    actual = warc.read_records(warc.read_index(scattered, target), target).collect()

    responses = {
        r.headers["warc-record-id"]: r
        for r in actual
        if "warc-refers-to" not in r.headers
    }
    restored = Counter()
    for row in actual:
        original = responses[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert int(row.http_headers["content-length"]) == len(original.payload)
        id_pair = row.headers.get("page-id"), original.headers.get("page-id")
        restored[*id_pair, original.payload.decode()] += 1
    page_ids = [None if page_id is None else str(page_id) for page_id, _, _ in rows]
    assert restored == Counter(
        (page_id, "10" if page_id and html == duplicate_html else page_id, html or "")
        for page_id, (_, _, html) in zip(page_ids, rows)
    )
    revisit_payloads = [
        row.payload for row in actual if row.headers["warc-type"] == "revisit"
    ]
    assert revisit_payloads == [b""] * 59
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, source)
