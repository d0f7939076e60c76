"""Tests for ARC and WARC handling. All captures are synthetic, and some files are deliberately corrupted."""

import gzip
import hashlib
import random
import zlib
from base64 import b32encode

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockwright.llm.archive_records import (
    CorruptRecord,
    arc_records,
    serialize_warc_record,
)
from stockwright.llm.warc import read_archive_files, convert_arc, read_warc
from tests.llm.samples import table, with_conflicting_columns

ARCHIVE_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = b"\nhttp://fake.test/ 192.0.2.9 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n\xff\0"


def build_arc_record(version, url, block, date="19961104142103"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file(version, *captures, pack=bytes):
    file_header = ("filedesc://old.arc", f"{version} 0 Test\nfields\n".encode())
    return b"".join(
        pack(build_arc_record(version, *capture))
        for capture in (file_header, *captures)
    )


def members(content):
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_headers_by_version_and_blocks_by_declared_length(pack):
    captures = [
        ("http://a.test/with space/é", PAYLOAD_WITH_FAKE_HEADERS, "199611041421"),
        ("dns:a.test", b""),
    ]
    records = list(
        arc_records(
            build_arc_file(1, *captures, pack=pack)
            + build_arc_file(2, *captures, pack=pack)
        )
    )
    assert [record.version for record in records] == [1, 1, 1, 2, 2, 2]
    assert [record.block for record in records if "filedesc" not in record.url] == [
        PAYLOAD_WITH_FAKE_HEADERS,
        b"",
    ] * 2
    assert records[4][2:6] == (
        "http://a.test/with%20space/%C3%A9",
        "192.0.2.1",
        "1996-11-04T14:21:00Z",
        "text/html",
    )
    assert records[3].offset == len(build_arc_file(1, *captures))


def test_parsing_resumes_after_corrupt_records():
    valid_record = build_arc_record(1, "http://good.test/", b"fine")
    corrupt_records = [
        b"garbage\nmore garbage\n",
        build_arc_record(2, "http://other-version.test/", b"x"),
        build_arc_record(1, "http://bad-date.test/", b"x", "19961399000000"),
        valid_record.replace(b" 4\n", b" 2\n"),
    ]
    content = (
        build_arc_file(1)
        + b"".join(part + valid_record for part in corrupt_records)
        + valid_record.replace(b" 4\n", b" 99999999999999\n")
    )
    assert [isinstance(record, CorruptRecord) for record in arc_records(content)] == [
        False,
        True,
    ] * 5
    *_, last = arc_records(gzip.compress(build_arc_file(1) + valid_record * 50)[:-9])
    assert last.problem == "the compressed stream is broken"


def test_arc_to_warc_round_trip(spark, tmp_path):
    large_payload = random.Random(0).randbytes(17 << 20)
    payloads = {
        "a": PAYLOAD_WITH_FAKE_HEADERS,
        "b": PAYLOAD_WITH_FAKE_HEADERS,
        "c": PAYLOAD_WITH_FAKE_HEADERS,
        "empty": b"",
        "void": b"",
        "large": large_payload,
    }
    dates = {"b": "19950101000000"}
    captures = [
        (f"http://{n}.test/", HTTP_HEADERS + body, dates.get(n, "20000101000000"))
        for n, body in payloads.items()
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(
        build_arc_file(
            1, *captures[:1], *captures[3:], ("dns:a.test", PAYLOAD_WITH_FAKE_HEADERS)
        )
    )
    (tmp_path / "arc/two.arc.gz").write_bytes(
        build_arc_file(2, *captures[1:3], pack=gzip.compress)
    )
    manifest = convert_arc(
        read_archive_files(spark, tmp_path / "arc"), tmp_path / "warc"
    ).collect()
    records = read_warc(read_archive_files(spark, tmp_path / "warc")).collect()

    common_columns = ["record_id", "record_type", "date", "refers_to", "problem"]
    assert sorted([row[name] for name in common_columns] for row in manifest) == sorted(
        [r[n] for n in common_columns] for r in records
    )
    assert len({row.record_id for row in records}) == len(records) == 9
    by_name = {
        row.url.removeprefix("http://").removesuffix(".test/"): row
        for row in records
        if row.url
    }
    assert (by_name["dns:a.test"].record_type, by_name["dns:a.test"].payload) == (
        "resource",
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    for name, original in {
        "a": "b",
        "b": None,
        "c": "b",
        "empty": None,
        "void": "empty",
        "large": None,
    }.items():
        row = by_name[name]
        assert (
            row.payload_digest
            == "sha1:" + b32encode(hashlib.sha1(payloads[name]).digest()).decode()
        )
        assert (row.http_headers, row.problem) == (HTTP_HEADERS.decode(), None)
        expected = (
            ("revisit", by_name[original].record_id, b"")
            if original
            else ("response", None, payloads[name])
        )
        assert (row.record_type, row.refers_to, row.payload) == expected

    raw_records = [
        record
        for file in tmp_path.glob("warc/*.warc.gz")
        for record in members(file.read_bytes())
        if record
    ]
    assert len(raw_records) == 9
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in raw_records
    )


def test_precedence_min_revisit_bytes_and_edge_case_rows(spark, tmp_path):
    content = build_arc_file(
        1,
        *(
            (f"http://{n}.test/", HTTP_HEADERS + (b"long" if n < 3 else b"x"))
            for n in range(5)
        ),
    )
    rows = [
        ("twice", content),
        ("twice", content),
        (None, b"not an archive"),
        ("null", None),
        ("empty", b""),
    ]
    archives_df = with_conflicting_columns(
        table(spark, ARCHIVE_SCHEMA, rows), "revisits", "record_id"
    )
    url_number_desc = -F.regexp_extract("url", r"\d", 0).try_cast("int")
    manifest_df = convert_arc(
        archives_df, tmp_path / "warc", precedence=url_number_desc, min_revisit_bytes=2
    )
    assert manifest_df.filter("problem IS NOT NULL").select(
        "path", "offset"
    ).collect() == [("", 0)]
    assert manifest_df.count() == 13
    records = (
        read_warc(read_archive_files(spark, tmp_path / "warc"))
        .dropna(subset="url")
        .orderBy("url")
        .collect()
    )
    assert [row.record_type for row in records] == ["revisit"] * 4 + ["response"] * 6


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    assert (
        convert_arc(table(spark, ARCHIVE_SCHEMA, []), tmp_path / "warc").collect() == []
    )
    assert read_warc(read_archive_files(spark, tmp_path / "warc")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(table(spark, ARCHIVE_SCHEMA, []), tmp_path / "warc")


def test_read_warc_reports_corruption(spark):
    record = serialize_warc_record({"WARC-Type": "resource"}, b"content")
    content = (
        record
        + record.replace(b"content", b"CONTENT")
        + b"junk\n"
        + record
        + record[:-8]
    )
    problems = [
        row.problem
        for row in read_warc(table(spark, ARCHIVE_SCHEMA, [("x", content)])).collect()
    ]
    assert problems == [
        None,
        "the digest does not match",
        "not a version line",
        None,
        "the declared length is wrong",
    ]
