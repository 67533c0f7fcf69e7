import gzip
import json
import zlib
from datetime import datetime
from hashlib import sha256

import pytest

from rowferry.errors import OutputExists
from rowferry.llm import warc
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, create_df

# Synthetic pages and records.
PAGE = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def record(number):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{number}>\r\n"
    return (
        f"{header}content-length: {number}\r\n\r\n".encode()
        + b"\xff" * number
        + b"\r\n\r\n"
    )


def round_trip(spark, output_dir, rows):
    pages_df = with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    archives_df = warc.write_archives(
        pages_df,
        output_dir / "whole files",
        collection="test",
        fetched_at=datetime(2026, 1, 2),
    )
    assert sum(row.records for row in archives_df.collect()) == len(rows)
    warc.normalize_archives(
        spark, output_dir / "whole files", output_dir / "by [record]"
    )
    return warc.read_records(warc.read_index(spark, output_dir / "by [record]"))


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_huge):
    html_by_id = {3: PAGE, -2: PAGE, 9: PAGE, 4: None, 5: "", 6: "x" * 99, 7: "x" * 99}
    html_by_id |= {10: "é" * 50, 11: "é" * 50, 12: "long " * 900_000, None: PAGE}
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [(20, None, "twice")] * 2 + [
        (21, "http://example.org/a b\r\nWARC-Type: x", "")
    ]
    records_df = round_trip(spark, tmp_path, rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {3: -2, 9: -2, 11: 10}.get(page_id)
        type_and_payload = ("revisit", b"") if original_id else ("response", payload)
        expected.append(
            (
                page_id,
                original_id,
                *type_and_payload,
                len(payload),
                sha256(payload).hexdigest(),
            )
        )
    id_columns = (warc.extract_page_id("record_id"), warc.extract_page_id("refers_to"))
    actual_df = records_df.select(
        *id_columns, "record_type", "payload", "payload_bytes", "payload_digest"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    urls = {row.url for row in records_df.select("url").collect()}
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20x"} < urls


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).count() == 0
    with pytest.raises(OutputExists):
        round_trip(spark, tmp_path, [])


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [record(number) for number in range(300)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    warc.normalize_archives(spark, tmp_path / "in", tmp_path / "out")

    archive, sidecar = (
        path.read_bytes() for path in sorted((tmp_path / "out").iterdir())
    )
    entries = list(map(json.loads, sidecar.splitlines()))
    members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
    assert [zlib.decompress(member, 31) for member in members] == records
    assert b"".join(members) == archive

    entry_df = warc.read_index(spark, tmp_path / "out").filter(
        "record_id = '<urn:x:17>'"
    )
    assert [row.payload for row in warc.read_records(entry_df).collect()] == [
        b"\xff" * 17
    ]


def test_reports_corruption_and_preserves_preceding_records(spark, tmp_path):
    # Deliberately corrupted archives.
    valid_records = record(1) + record(2)
    archives = {
        "members": gzip.compress(record(1)) + gzip.compress(record(2)),
        "cut_record": gzip.compress(valid_records + record(50)[:-20]),
        "cut_stream": gzip.compress(valid_records) + gzip.compress(record(3))[:14],
        "junk": gzip.compress(valid_records + b"not a record\n"),
    }
    for name, content in archives.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "same.warc.gz").write_bytes(content)
    results = warc.normalize_archives(
        spark, tmp_path / "in", tmp_path / "out"
    ).collect()

    assert {
        row.source.split("/")[-2]: (row.records, bool(row.damage)) for row in results
    } == {name: (2, name != "members") for name in archives}
    assert warc.read_records(warc.read_index(spark, tmp_path / "out")).count() == 8
