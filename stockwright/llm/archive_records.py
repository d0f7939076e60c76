"""Record parsing for ARC (versions 1 and 2) and WARC 1.1 files, plain or gzipped, and WARC serialization."""

from __future__ import annotations

import io
import math
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from hashlib import sha1
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote_from_bytes

# Both versions start with URL, IP address, date and content type, and end with the length. Version 2 has the
# status, checksum, redirect, offset and file name in between. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<address>[\da-fA-F.:-]+) (?P<date>\d{8,14}) (?P<type>\S+(?: \S+=\S+)?)"
_ARC_HEADERS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS + rb" [\d-]+ \S+ \S+ [\d-]+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_ARC_VERSION_BLOCK_PREFIX = b"filedesc://"
_WARC_VERSION_PREFIX = b"WARC/"
_WRONG_LENGTH_MESSAGE = "the declared length is wrong"
_MIN_TIMESTAMP = "00000101000000"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_WARC_FIELD = re.compile(r"^([^:\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_UNPRINTABLE = re.compile(rb"[^!-~]+")
_READ_CHUNK_BYTES = 16 << 20
_DECOMPRESS_CHUNK_BYTES = 16 << 10
_DECOMPRESSION_ERRORS = (EOFError, zlib.error)


class ArcRecord(NamedTuple):
    """An ARC capture or version block. `offset` is in uncompressed bytes, and `date` is in WARC format."""

    offset: int
    version: int
    url: str
    address: str
    date: str
    content_type: str
    block: bytes


class WarcRecord(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    offset: int
    fields: dict[str, str]
    block: bytes


class CorruptRecord(NamedTuple):
    """A section of a file that could not be parsed as a record."""

    offset: int
    problem: str


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest of `content` in WARC's `algorithm:value` format."""
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty `fields` and adding the digest and length of `block`."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def arc_records(content: bytes) -> Iterator[ArcRecord | CorruptRecord]:
    """Parse one or more concatenated ARC files. After corrupt data, parsing resumes at the next header line."""
    reader, versions = _PushbackReader(content), (2, 1)

    def parse_record(line: bytes, offset: int) -> ArcRecord | CorruptRecord | None:
        nonlocal versions
        is_version_block = line.startswith(_ARC_VERSION_BLOCK_PREFIX)
        header = _parse_arc_header(
            line, offset, (2, 1) if is_version_block else versions
        )
        if header is None:
            return None
        record, length = header
        block = reader.block(length)
        # Writers disagree on whether the length of the version block includes the blank line after it.
        trailer = b"" if is_version_block else reader.line()
        if is_version_block:
            versions = (
                (int(block[:1]),) if block[:2] in (b"1 ", b"2 ") else (record.version,)
            )
        if len(block) < length or trailer.strip():
            reader.put_back(block + trailer)
            return CorruptRecord(offset, _WRONG_LENGTH_MESSAGE)
        return record._replace(block=block)

    return _iter_records(reader, parse_record, "not a header line")


def warc_records(content: bytes) -> Iterator[WarcRecord | CorruptRecord]:
    """Parse a WARC file. After corrupt data, parsing resumes at the next version line."""
    reader = _PushbackReader(content)

    def parse_record(line: bytes, offset: int) -> WarcRecord | CorruptRecord | None:
        if not line.startswith(_WARC_VERSION_PREFIX):
            return None
        header = b"".join(takewhile(bytes.strip, iter(reader.line, b"")))
        fields = {
            name.lower(): value
            for name, value in _WARC_FIELD.findall(header.decode(errors="replace"))
        }
        raw_length = fields.get("content-length", "")
        length = (
            int(raw_length) if raw_length.isdecimal() and len(raw_length) <= 18 else -1
        )
        block = reader.block(length)
        trailer = reader.line()
        if len(block) != length or (
            trailer.strip() and not trailer.startswith(_WARC_VERSION_PREFIX)
        ):
            reader.put_back(block + trailer)
            return CorruptRecord(offset, _WRONG_LENGTH_MESSAGE)
        reader.put_back(trailer)
        return WarcRecord(offset, fields, block)

    return _iter_records(reader, parse_record, "not a version line")


def _iter_records(
    reader: _PushbackReader,
    parse_record: Callable[[bytes, int], tuple | None],
    error_message: str,
) -> Iterator:
    """Yield the records from `parse_record(line, offset)`. Report a run of invalid lines once, as `error_message`."""
    in_corrupt_section = False
    while True:
        offset = reader.offset
        try:
            if not (line := reader.line()):
                return
            if line.isspace():
                continue
            record = parse_record(line, offset)
        except _DECOMPRESSION_ERRORS:
            record = CorruptRecord(offset, "the compressed stream is broken")
        if record or not in_corrupt_section:
            yield record or CorruptRecord(offset, error_message)
        in_corrupt_section = record is None or isinstance(record, CorruptRecord)


class _PushbackReader:
    """Reader for a file's uncompressed bytes. Data over-read due to a wrong length can be pushed back and rescanned."""

    def __init__(self, content: bytes) -> None:
        is_gzipped = content.startswith(_GZIP_MAGIC[:2])
        self._stream = (
            io.BufferedReader(
                _ResumableGzipReader(content), 8 * _DECOMPRESS_CHUNK_BYTES
            )
            if is_gzipped
            else io.BytesIO(content)
        )
        self._returned = io.BytesIO()
        self._size = math.inf
        self.offset = 0

    def line(self) -> bytes:
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline()
        self.offset += len(line)
        return line

    def block(self, length: int) -> bytes:
        """Read up to `length` bytes. Reads are chunked so that a wrong length does not preallocate memory."""
        chunks, end = [], self.offset + length
        while self.offset < end <= self._size:
            chunk_size = min(end - self.offset, _READ_CHUNK_BYTES)
            chunks.append(
                self._returned.read(chunk_size) or self._stream.read(chunk_size)
            )
            self.offset += len(chunks[-1])
            if not chunks[-1]:
                self._size = self.offset
        return b"".join(chunks)

    def put_back(self, content: bytes) -> None:
        """Rewind to the start of `content`, which must be the most recently read bytes."""
        if self._returned.read(1):
            self._returned.seek(-len(content) - 1, io.SEEK_CUR)
        else:
            self._returned = io.BytesIO(content)
        self.offset -= len(content)


class _ResumableGzipReader(io.RawIOBase):
    """Gzip reader that raises once for a corrupt member and then resumes at the next member.

    `gzip.GzipFile` cannot resume, and it copies its whole buffer for every member, which here means every record.
    """

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._start_member(0)

    def _start_member(self, position: int) -> None:
        self._member, self._start, self._position = (
            zlib.decompressobj(GZIP_FORMAT),
            position,
            position,
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            decompressed = self._inflate(len(buffer))
        except _DECOMPRESSION_ERRORS:
            next_member_offset = self._content.find(_GZIP_MAGIC, self._start + 1)
            self._start_member(
                next_member_offset if next_member_offset >= 0 else len(self._content)
            )
            raise
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _inflate(self, max_length: int) -> bytes:
        while self._start < len(self._content):
            compressed = self._content[
                self._position : self._position + _DECOMPRESS_CHUNK_BYTES
            ]
            decompressed = self._member.decompress(compressed, max_length)
            self._position += len(compressed) - len(
                self._member.unused_data or self._member.unconsumed_tail
            )
            if self._member.eof:
                self._start_member(self._position)
            elif not (compressed or decompressed):
                raise EOFError("the gzip member is incomplete")
            if decompressed:
                return decompressed
        return b""


def _parse_arc_header(
    line: bytes, offset: int, versions: tuple[int, ...]
) -> tuple[ArcRecord, int] | None:
    """Parse `line` as one of `versions`. Return the record (with an empty block) and its block length, or None."""
    for version in versions:
        if match := _ARC_HEADERS[version].fullmatch(line):
            timestamp = match["date"].decode() + _MIN_TIMESTAMP[len(match["date"]) :]
            try:
                date = datetime.fromisoformat(
                    f"{timestamp[:8]}T{timestamp[8:]}"
                ).isoformat()
            except ValueError:
                return None
            url = _UNPRINTABLE.sub(
                lambda m: quote_from_bytes(m[0]).encode(), match["url"]
            ).decode()
            address = match["address"].decode()
            content_type = match["type"].decode("latin-1")
            return ArcRecord(
                offset, version, url, address, f"{date}Z", content_type, b""
            ), int(match["length"])
    return None
