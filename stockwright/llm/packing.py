"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Spark computes a histogram of piece lengths, which has at most `capacity` rows. `packing_plan` uses it to
plan the layout of every sequence in the corpus. Spark then ranks the pieces and looks up each placement
in the broadcast layout by rank. Full-length pieces already fill a sequence and are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.packing_plan import SequenceBatch, plan_batches
from stockwright.session import get_task_count
from stockwright.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, *, groups: int = 256, small_share: float = 0.125
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` based on its `length` column.

    Pieces longer than `small_share` of the capacity are split into `groups` groups of equal cardinality,
    rounded up within each group and packed using optimal configurations of the rounded sizes. Each slot is
    then filled with the longest actual piece that fits, and small pieces are packed into the remaining space
    by best fit. Offsets within a sequence are contiguous from 0; sequence ids are unique but not consecutive.

    Pieces of equal length are ordered by a hash of their row id, so duplicate rows are placed separately.
    A piece whose length is null, non-positive or over the capacity gets a null placement. Existing
    `sequence_id` and `offset` columns are replaced; all other columns pass through, including nulls.
    Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_df = pieces.select(
        F.struct("*").alias("piece"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize to keep the row ids stable and avoid computing the pieces for both the histogram and the result.
    indexed_df = materialize(indexed_df, "pieces", compression="zstd")
    is_partial = F.col("length").between(1, capacity - 1)
    partial_df = indexed_df.filter(is_partial)
    histogram = dict(partial_df.groupBy("length").count().collect())
    batches = plan_batches(histogram, capacity, groups, small_share)

    packed_df = _rank_within_length(partial_df).select(
        "piece", _lookup_placement(pieces, batches).alias("place")
    )
    full_sequence_id = F.col("serial") + sum(batch.sequences for batch in batches)
    full_placement = F.struct(
        full_sequence_id.alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    full_or_invalid_df = indexed_df.filter(~is_partial).select(
        "piece", F.when(F.col("length") == capacity, full_placement)
    )
    return packed_df.union(full_or_invalid_df).select("piece.*", "place.*")


def assemble_sequences(packed_df: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed token pieces into one row per sequence: `sequence_id`, `length`, `ids` and `spans`.

    Each span holds a piece's `offset`, `length` and document id, as needed to build an attention mask.
    Pieces with a null `sequence_id` are dropped.
    """
    piece_struct = F.struct(
        "offset", "length", F.col(id_column).alias("document"), "ids"
    )
    grouped = packed_df.filter(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return grouped.agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece_struct)).alias("parts"),
    ).select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("spans"),
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among rows of the same length, salting the window to avoid skew on common lengths."""
    keys = ["length", "slice"]
    salted_df = df.withColumn(
        "slice", F.pmod(F.xxhash64("serial"), F.lit(get_task_count(df.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy(keys).count().select(*keys, preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(keys).orderBy(F.xxhash64("serial"), "serial")
    )
    return (
        salted_df.withColumn("within", local_rank)
        .join(offsets_df, keys)
        .withColumn("rank", F.expr("before + within - 1"))
    )


def _lookup_placement(pieces: DataFrame, batches: list[SequenceBatch]) -> Column:
    """Return a struct column with the planned `sequence_id` and `offset` for a piece's `length` and `rank`."""
    slots, first_sequence_id = [], 0
    for batch in batches:
        offset = 0
        for length, copies in batch.contents:
            slots.append(
                (length, first_sequence_id, offset, copies, copies * batch.sequences)
            )
            offset += length * copies
        first_sequence_id += batch.sequences
    broadcast_layout = pieces.sparkSession.sparkContext.broadcast(
        np.array(sorted(slots), np.int64).reshape(-1, 5).T.copy()
    )

    def lookup(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, first_sequence_ids, offsets, copies, piece_counts = (
            broadcast_layout.value
        )
        start_ranks = np.cumsum(piece_counts) - piece_counts
        global_rank = (
            start_ranks[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        slot = np.searchsorted(start_ranks, global_rank, "right") - 1
        sequence_index, copy_index = np.divmod(
            global_rank - start_ranks[slot], copies[slot]
        )
        placement = [
            first_sequence_ids[slot] + sequence_index,
            offsets[slot] + copy_index * lengths[slot],
        ]
        return pa.StructArray.from_arrays(placement, ["sequence_id", "offset"])

    return F.arrow_udf(lookup, "struct<sequence_id: long, offset: long>")(
        "length", "rank"
    )
