"""Expand rows with a duplicate count into individual rows.

Duplicate source entries produce duplicate result rows. These pass through joins and aggregations as a
single row with a count and are expanded last, so heavy duplication only adds to the cost of the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.session import get_shuffle_partitions, get_task_count

COPIES_PER_CHUNK = 500


def replicate_rows(
    df: DataFrame,
    count_col: str,
    order: Sequence[str] = (),
    together: Sequence[str] = (),
    widen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Replicate each row `count_col` times (at least once), replacing that column with `copy_number`.

    Copies are distributed across tasks in chunks. If `order` is given, chunks are range-partitioned by it.
    Otherwise, rows with equal values in the `together` columns share a partition, unless it would be too large.
    `widen` adds columns after repartitioning and must not trigger another shuffle.
    """
    chunks_df = df.withColumn(
        "_lot", F.explode(F.sequence(F.lit(1), count_col, F.lit(COPIES_PER_CHUNK)))
    )
    if order:
        chunks_df = chunks_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order, "_lot"
        )
    elif together:
        chunks_df = chunks_df.hint("rebalance", *together, "_lot")
    else:
        chunks_df = chunks_df.repartition(get_task_count(df.sparkSession))
    chunk_end = F.least(F.col("_lot") + (COPIES_PER_CHUNK - 1), count_col)
    replicated_df = (
        widen(chunks_df)
        .withColumn("copy_number", F.explode(F.sequence("_lot", chunk_end)))
        .drop(count_col, "_lot")
    )
    # Spark does not track sort order across `explode`, so a partitioned write would otherwise sort all rows again.
    return (
        replicated_df.sortWithinPartitions(*order, "copy_number")
        if order
        else replicated_df
    )
