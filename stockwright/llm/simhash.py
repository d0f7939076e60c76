"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Text is lowercased (A-Z only) and split on ASCII whitespace. Its shingles, including duplicates, are hashed
with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. Fingerprints are
deduplicated before `byte_index` links similar ones, so exact duplicates add no cost to that step.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockwright.llm.arrays import to_python_list
from stockwright.llm.byte_index import IndexSettings, find_spanning_edges
from stockwright.llm.grouping import salted_left_join, find_connected_components
from stockwright.llm.tasks import apply_text_udf
from stockwright.sources.scratch import materialize

SEED = 42
# Small enough that twice this count does not overflow int16.
_HASHES_PER_STEP = 16_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    index: IndexSettings = IndexSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `fingerprint` (16 hexadecimal digits) and `component_id`.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`.
    The component id is the smallest document id in the connected component.

    A text with fewer than `shingle_words` words is a single shingle. Null, empty and blank texts have a
    zero fingerprint and are linked like any other; long texts are never truncated. Rows with a null id are
    included, but the component id is null only if every id in the component is null. Duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(
        docs, shingle_words, max_distance, index, id_column, text_column
    ).select(
        F.col("document.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    index: IndexSettings = IndexSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text,
    and then by the other column values.
    """
    members_df = _assign_components(
        docs, shingle_words, max_distance, index, id_column, text_column
    )
    is_leader = (F.col("document") == F.col("leader")).alias("stays")
    counts_df = members_df.groupBy("document", is_leader).count()
    duplicates_df = materialize(
        counts_df.filter("count > 1 OR NOT stays"), "near-duplicates"
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _document_key(id_column, text_column).alias("document"),
    )
    tied_leaders_df = keyed_df.join(
        materialize(duplicates_df.filter("stays"), "repeated-leaders"),
        "document",
        "left_semi",
    )
    deduped_leaders_df = tied_leaders_df.groupBy("document").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        keyed_df.join(duplicates_df, "document", "left_anti")
        .unionByName(deduped_leaders_df)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_STEP), "<u8")):
        bit_votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int16
        ) - len(chunk)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in to_python_list(texts.cast(pa.large_binary()))
        ],
        pa.int64(),
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with the same id and sorts by id (nulls last), then text hash."""
    is_null_id = F.col(id_column).isNull()
    text_hash = F.xxhash64(text_column)
    return F.struct(
        is_null_id.alias("unnamed"),
        F.col(id_column).alias("id"),
        text_hash.alias("digest"),
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    index: IndexSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each `document` key with its `fingerprint` and `leader`, the smallest key in its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_col = apply_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text_column,
        "long",
    )
    fingerprints_df = docs.select(
        _document_key(id_column, text_column).alias("document"),
        fingerprint_col.alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct-fingerprints",
    )
    labels_df = find_connected_components(
        materialize(find_spanning_edges(distinct_df, max_distance, index), "links")
    )
    components_df = distinct_df.join(
        labels_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    components_df = materialize(
        components_df.withColumn("label", F.coalesce("label", "fingerprint")),
        "components",
    )
    leaders_df = components_df.groupBy("label").agg(F.min("first").alias("leader"))
    leader_lookup_df = salted_left_join(
        components_df.drop("first"), leaders_df, ["label"], ["fingerprint"]
    ).drop("label")
    return salted_left_join(
        fingerprints_df, leader_lookup_df, ["fingerprint"], ["document"]
    )
