"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC archives.

Archives are rows of (`path`, `content`), as returned by `read_archive_files`, so any file system that Spark
supports works. A task holds one compressed file in memory and decompresses it record by record.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.llm.archive_records import (
    GZIP_FORMAT,
    ArcRecord,
    CorruptRecord,
    arc_records,
    digest,
    split_http_response,
    serialize_warc_record,
    warc_records,
)
from stockwright.llm.grouping import salted_left_join
from stockwright.llm.tasks import MAX_CHUNK_BYTES, prepare_workers
from stockwright.sources.files import HadoopFolder
from stockwright.sources.scratch import materialize

# WARC 1.1 profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = (
    "path string, offset long, problem string, record_id string, record_type string, url string, date string, "
    "http_headers string, payload_digest string"
)
_ROWS_PER_BATCH = 4096


def read_archive_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Recursively read the `path` and `content` of every file in `folder`. Spark limits each file to 2 GB."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(os.fspath(folder)).select("path", "content")


def convert_arc(
    archives_df: DataFrame,
    output: str | os.PathLike,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert ARC archives to `.warc.gz` files in the new folder `output`, and return a manifest of the records.

    A version block becomes `warcinfo`, an HTTP capture a `response`, and any other capture a `resource`.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the
    smallest `precedence` keeps its payload and the others become `revisit` records. `precedence` is an
    expression over the manifest columns and defaults to `date`; ties are broken by path and offset.
    Record ids are deterministic, so a retried task writes the same bytes.

    The manifest has `path`, `offset`, `problem`, `record_id`, `record_type`, `url`, `date`, `http_headers`,
    `payload_digest`, `payload_bytes`, `arc_version` and `refers_to`. A corrupt section of a file is skipped
    and reported with its `problem`; records after a corrupt gzip member, or covered by an incorrect length,
    are still converted. Null or empty content yields no records, a null path becomes an empty string, and
    payloads may be empty or of any length. A duplicate archive is converted twice, with the same ids. Other
    columns are ignored, and empty input produces a folder with no records.
    """
    archives_df = _select_path_and_content(archives_df)
    manifest_df = materialize(
        _flat_map_files(
            archives_df,
            _list_arc_records,
            f"{_RECORD_SCHEMA}, payload_bytes long, arc_version int",
        ),
        "arc-records",
    )
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    rank = (F.col("date") if precedence is None else precedence).alias("rank")
    first_record = F.min(
        F.struct(
            rank.isNull().alias("unranked"),
            rank,
            "path",
            "offset",
            "record_id",
            "url",
            "date",
        )
    )
    responses_df = manifest_df.where(is_dedup_candidate)
    originals_df = responses_df.groupBy("payload_digest").agg(
        first_record.alias("original"), F.count("*").alias("records")
    )
    with_original_df = salted_left_join(
        responses_df,
        originals_df.where("records > 1"),
        ["payload_digest"],
        ["record_id"],
    )
    original = F.struct("original.record_id", "original.url", "original.date").alias(
        "original"
    )
    revisits_df = with_original_df.where(
        F.col("record_id") != F.col("original.record_id")
    ).select("path", "record_id", original)
    revisits_df = materialize(revisits_df.distinct(), "revisits")

    revisits_by_file_df = revisits_df.groupBy("path").agg(
        F.collect_list(F.struct("record_id", "original")).alias("revisits")
    )
    to_convert_df = archives_df.join(
        materialize(revisits_by_file_df, "revisits-by-file"), "path", "left"
    )
    _write_members(
        _flat_map_files(
            to_convert_df,
            partial(_convert_arc_records, level=compression_level),
            "member binary",
        ),
        output,
    )

    annotated_df = manifest_df.join(
        revisits_df.select("record_id", "original"), "record_id", "left"
    )
    record_type = F.when(F.col("original").isNotNull(), "revisit").otherwise(
        F.col("record_type")
    )
    refers_to = F.col("original.record_id").alias("refers_to")
    return annotated_df.withColumn("record_type", record_type).select(
        *manifest_df.columns, refers_to
    )


def read_warc(archives_df: DataFrame) -> DataFrame:
    """Parse WARC archives into one row per record.

    The columns are `path`, `offset`, `problem`, `record_id`, `record_type`, `url`, `date`, `http_headers`,
    `payload_digest`, `refers_to` and `payload`, which is empty for a revisit. SHA-1 digests are verified
    against the content; a mismatch or a corrupt section of a file yields a row with `problem` set. Edge
    cases in the input are handled as in `convert_arc`.
    """
    return _flat_map_files(
        _select_path_and_content(archives_df),
        _parse_warc_rows,
        f"{_RECORD_SCHEMA}, refers_to string, payload binary",
    )


def _select_path_and_content(archives_df: DataFrame) -> DataFrame:
    path = F.col("path").cast("string")
    content = F.col("content").cast("binary")
    return archives_df.select(
        F.coalesce(path, F.lit("")).alias("path"),
        F.coalesce(content, F.lit(b"")).alias("content"),
    )


def _flat_map_files(
    archives_df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call `func` with each archive's columns as keyword arguments, and emit its rows in size-bounded batches."""
    prepare_workers(archives_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in func(**archive):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row.values() if isinstance(value, bytes)
                )
                if buffered_bytes >= MAX_CHUNK_BYTES or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives_df.mapInArrow(process_batches, schema)


def _make_record_id(path: str, record: ArcRecord) -> str:
    name = (
        f"{path} {record.offset} {record.url} {record.date} {zlib.crc32(record.block)}"
    )
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _split_arc_record(record: ArcRecord) -> tuple[str, bytes, bytes]:
    """Return the WARC record type, HTTP headers and payload of an ARC record."""
    if record.url.startswith("filedesc://"):
        return "warcinfo", b"", record.block
    http_headers, payload = split_http_response(record.block)
    return "response" if http_headers else "resource", http_headers, payload


def _list_arc_records(path: str, content: bytes) -> Iterator[dict]:
    for record in arc_records(content):
        if isinstance(record, CorruptRecord):
            yield {"path": path, **record._asdict()}
            continue
        record_type, http_headers, payload = _split_arc_record(record)
        yield {
            "path": path,
            "offset": record.offset,
            "record_id": _make_record_id(path, record),
            "record_type": record_type,
            "url": record.url,
            "date": record.date,
            "http_headers": http_headers.decode("latin-1"),
            "payload_digest": digest(payload),
            "payload_bytes": len(payload),
            "arc_version": record.version,
        }


def _convert_arc_records(
    path: str, content: bytes, revisits: list[dict] | None, level: int
) -> Iterator[dict]:
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or ()
    }
    warcinfo_id = None
    for record in arc_records(content):
        if isinstance(record, CorruptRecord):
            continue
        record_id = _make_record_id(path, record)
        block = record.block
        record_type, http_headers, payload = _split_arc_record(record)
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": record.date,
        }
        if record_type == "warcinfo":
            warcinfo_id = record_id
        else:
            fields["WARC-Warcinfo-ID"] = warcinfo_id
            fields["WARC-Target-URI"] = record.url
            fields["WARC-IP-Address"] = (
                None if record.address in ("-", "0", "0.0.0.0") else record.address
            )
            fields["WARC-Payload-Digest"] = digest(payload)
        if original := originals.get(record_id):
            block = http_headers
            fields["WARC-Type"] = "revisit"
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = original["record_id"]
            fields["WARC-Refers-To-Target-URI"] = original["url"]
            fields["WARC-Refers-To-Date"] = original["date"]
        fields["Content-Type"] = (
            "application/http; msgtype=response"
            if http_headers
            else record.content_type
        )
        yield {"member": _gzip_member(serialize_warc_record(fields, block), level)}


def _gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, as WARC tools expect, and strip the trailing zero byte.

    A member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If that byte
    is nonzero, an empty member is appended so that there is still a zero byte to strip.
    """
    compress = partial(zlib.compress, level=level, wbits=GZIP_FORMAT)
    member = compress(record)
    return (member if member.endswith(b"\0") else member + compress(b""))[:-1]


def _write_members(members_df: DataFrame, output: str | os.PathLike) -> None:
    """Write gzip members with Spark's text sink, whose commit protocol discards the output of failed tasks.

    The sink appends a line separator to each row, which restores the zero byte stripped by `_gzip_member`.
    """
    members_df.select(F.col("member").cast("string")).write.text(
        os.fspath(output), compression="none", lineSep="\0"
    )
    folder = HadoopFolder(members_df.sparkSession, output)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: folder.rename(
                    name, f"{name.removesuffix('.txt')}.warc.gz"
                ),
                folder.names_in(""),
            )
        )


def _parse_warc_rows(path: str, content: bytes) -> Iterator[dict]:
    for record in warc_records(content):
        if isinstance(record, CorruptRecord):
            yield {"path": path, **record._asdict()}
            continue
        fields = record.fields
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = (
            split_http_response(record.block) if is_http else (b"", record.block)
        )
        digest_checks = [(fields.get("warc-block-digest", ""), record.block)]
        if fields.get("warc-type") in ("response", "resource"):
            digest_checks.append((fields.get("warc-payload-digest", ""), payload))
        digests_match = all(
            expected == digest(data)
            for expected, data in digest_checks
            if expected.startswith("sha1:")
        )
        yield {
            "path": path,
            "offset": record.offset,
            "problem": None if digests_match else "the digest does not match",
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "http_headers": http_headers.decode("latin-1"),
            "payload_digest": fields.get("warc-payload-digest"),
            "refers_to": fields.get("warc-refers-to"),
            "payload": payload,
        }
