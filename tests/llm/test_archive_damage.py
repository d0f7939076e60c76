"""Tests that a corrupt record does not affect the rest of an archive. All archives and corruption are synthetic."""

import gzip
import random
import re

import pytest

from stockwright.llm.archive_records import (
    CorruptRecord,
    arc_records,
    serialize_warc_record,
    warc_records,
)
from tests.llm.samples import text

BLOCKS = [text(seed, 40_000 if seed == 3 else 30 + seed).encode() for seed in range(8)]


def arc_record(block):
    return b"http://a.test/ 192.0.2.1 20010203040506 text/plain %d\n%s\n" % (
        len(block),
        block,
    )


def warc_record(block):
    return serialize_warc_record({"WARC-Type": "resource"}, block)


def with_content_length(record, length):
    return re.sub(
        rb"(text/plain|Content-Length:) \d+", rb"\1 %d" % length, record, count=1
    )


def outcomes(records):
    return [
        record.problem if isinstance(record, CorruptRecord) else record.block
        for record in records
    ]


parametrize_archive_formats = pytest.mark.parametrize(
    "write, read", [(arc_record, arc_records), (warc_record, warc_records)]
)


@parametrize_archive_formats
@pytest.mark.parametrize("store", [bytes, gzip.compress])
@pytest.mark.parametrize("length", [5, 1_500, 10**17])
def test_recovers_records_after_wrong_content_length(write, read, store, length):
    records = [
        with_content_length(write(block), length) if n < 2 else write(block)
        for n, block in enumerate(BLOCKS)
    ]
    parsed = list(read(b"".join(map(store, records))))
    assert outcomes(parsed) == ["the declared length is wrong"] * 2 + BLOCKS[2:]
    assert [record.offset for record in parsed] == [
        len(b"".join(records[:n])) for n in range(len(records))
    ]


@parametrize_archive_formats
@pytest.mark.parametrize("broken", [1, 3, 7])
def test_resumes_after_corrupt_gzip_member(write, read, broken):
    members = [gzip.compress(write(block), mtime=0) for block in BLOCKS]
    rng = random.Random(broken)
    for _ in range(20):
        offset = rng.randrange(12, len(members[broken]) - 12)
        head = members[broken][:offset]
        tail = members[broken][offset:]
        for corrupt_member in (head, head + bytes([tail[0] ^ 0xFF]) + tail[1:]):
            results = outcomes(
                read(
                    b"".join(
                        [*members[:broken], corrupt_member, *members[broken + 1 :]]
                    )
                )
            )
            assert "the compressed stream is broken" in results
            assert [block for block in results if isinstance(block, bytes)] == BLOCKS[
                :broken
            ] + BLOCKS[broken + 1 :]


@parametrize_archive_formats
def test_recovers_after_many_oversized_content_lengths(write, read):
    results = outcomes(
        read(with_content_length(write(BLOCKS[0]), 10**17) * 20_000 + write(b"last"))
    )
    assert results == ["the declared length is wrong"] * 20_000 + [b"last"]
