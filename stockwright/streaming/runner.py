"""Exactly-once aggregation of a stream into a state table.

A sales line can arrive weeks late and must still be counted, so no watermark could ever evict Spark's
aggregation state. The state is kept in a table instead. Each micro-batch is reduced to one row per key and
appended as a segment, so write cost depends only on the batch size, and readers merge the segments. The batch
ID is committed with the rows, so a batch that Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sources.files import HadoopFolder
from stockwright.sources.scratch import materialize
from stockwright.sources.stored import SINGLE_PARTITION, StoredTable, partition_by_value

Transform = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR = "stream"
OPENING_BALANCES_DIR = "opening"
# A segment is named after the ID of the last batch it includes.
SEGMENT_PARTITIONING = partition_by_value("segment")
MAX_SEGMENTS = 8


@dataclass(frozen=True)
class Pace:
    """Trigger settings. With an `interval` such as "5 minutes" a stream keeps running; otherwise it stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None

    def fixed(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize the static `df` for reuse if there can be multiple micro-batches; otherwise return it as is."""
        return materialize(df, purpose) if self.interval or self.files_per_batch else df


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class BatchAggregator:
    """Defines how micro-batches are aggregated into a state table.

    `reduce` aggregates a batch, whose ID is in the `batch` column, to one row per key; `combine` does the same
    for the rows of several segments. An existing table is rejected if it was written with different `terms`
    (the settings that affect its rows) or if it starts later than `since`.
    """

    reduce: Transform
    combine: Transform
    terms: Mapping[str, Any] = field(default_factory=dict)
    since: date = date.min


def aggregate_stream(
    stream_df: DataFrame,
    aggregator: BatchAggregator,
    output: str,
    trigger_config: Pace,
    opening: DataFrame | None = None,
) -> StoredTable:
    """Aggregate `stream_df` into the state table at `output`, and return the table when the stream ends.

    Spark pushes nothing from `aggregator` down to the scan, so filter and project `stream_df` beforehand.
    If given, the `opening` balances are written alongside the state table before the stream starts.
    """
    state_table = StoredTable(stream_df.sparkSession, output, SEGMENT_PARTITIONING)
    metadata = {
        "terms": json.dumps(aggregator.terms, sort_keys=True, default=str),
        "since": aggregator.since.isoformat(),
    }
    if state_table.exists and (
        state_table.marks["terms"] != metadata["terms"]
        or state_table.marks["since"] > metadata["since"]
    ):
        stored_settings = f"{state_table.marks['terms']}, for the days from {state_table.marks['since']}"
        raise ValueError(
            f"{output} was filled under other settings ({stored_settings}); give this stream a folder of its own"
        )
    if opening is not None:
        StoredTable(
            stream_df.sparkSession, f"{output}/{OPENING_BALANCES_DIR}", SINGLE_PARTITION
        ).replace(opening)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        reduced_df = aggregator.reduce(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        _write_segment(
            state_table, reduced_df, [str(batch_id)], {**metadata, "batch": batch_id}
        )
        if len(state_table.folders) > MAX_SEGMENTS:
            _compact(state_table, aggregator.combine)

    apply_batches(stream_df, append_batch, state_table, trigger_config)
    return state_table


def apply_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    trigger_config: Pace,
) -> None:
    """Call `process_batch` on each micro-batch not yet in `table`. It must commit the batch ID as `marks["batch"]`."""
    if table.exists and not HadoopFolder(stream_df.sparkSession, table.path).names_in(
        CHECKPOINT_DIR
    ):
        raise ValueError(
            f"{table.path} has lost its stream checkpoint, so nothing tells which files it includes"
        )

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.marks.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.path} has batch {last_batch_id}, but its stream checkpoint is back at {batch_id}"
            )
        if batch_id > last_batch_id:
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/{CHECKPOINT_DIR}"
    ).trigger(**trigger)
    query = writer.foreachBatch(process_if_new).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def entries(state_table: StoredTable, segments: list[str] | None = None) -> DataFrame:
    """Read the rows of the given segments (all by default) without combining them."""
    return state_table.read(segments).drop("segment")


def read_opening_balances(spark: SparkSession, output: str) -> DataFrame:
    """Read the opening balances written when the stream at `output` was last started."""
    return StoredTable(spark, f"{output}/{OPENING_BALANCES_DIR}").read()


def _write_segment(
    state_table: StoredTable,
    df: DataFrame,
    segments: list[str],
    metadata: Mapping[str, Any],
) -> None:
    state_table.replace(
        df.withColumn("segment", F.lit(segments[-1])), segments, metadata
    )


def _compact(state_table: StoredTable, combine: Transform) -> None:
    """Merge the two newest segments, adding older ones while each has at most twice the rows selected so far."""
    *older, latest = sorted(state_table.folders, key=int)
    to_merge = [older.pop(), latest]
    while (
        older
        and state_table.read(older[-1:]).count()
        <= 2 * state_table.read(to_merge).count()
    ):
        to_merge.insert(0, older.pop())
    # Files superseded by this compaction are retained until the next one, so in-flight reads can finish.
    state_table.discard_own_leftovers()
    _write_segment(state_table, combine(entries(state_table, to_merge)), to_merge, {})
