"""Skew-resistant joins and group aggregations.

These helpers never force a broadcast, and prevent one for lookups that grow with the distributor network.
Spark estimates a lookup's size from its compressed files and ignores the replication from salting, so it
could collect gigabytes in one process. The shuffle joins used instead are kept balanced.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.text import folded

DISTRIBUTOR_SKU_KEYS = ["distributor_key", "sku_key"]
MIN_SALT_BUCKETS = 8
OCCUPIED_COLUMN = "_occupied"


def pair_key_columns(distributor_col: str, sku_col: str) -> list[Column]:
    """Return the normalized distributor name and SKU, aliased as the join keys between facts and plan rows."""
    return [
        folded(distributor_col).alias("distributor_key"),
        folded(sku_col).alias("sku_key"),
    ]


def hint_sort_merge(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which never broadcasts `lookup` and spills to disk when memory runs out."""
    return lookup.hint("merge")


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, skipping the sort. Needs few enough rows per distributor for a partition to fit in memory."""
    return lookup.hint("shuffle_hash")


def with_pair_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `totals` on distributor and SKU, filling missing totals with 0.

    All such joins use the same keys, so chaining them shuffles `df` only once.
    """
    return df.join(hint_sort_merge(totals), DISTRIBUTOR_SKU_KEYS, "left").fillna(
        0, [name for name in totals.columns if name not in DISTRIBUTOR_SKU_KEYS]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs`, matching columns by position."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the `on` columns using null-safe equality."""
    return _join_on_conditions(
        left, right, {key: f"{key} <=> _other_{key}" for key in on}, how
    )


def left_join_copartitioned(
    left: DataFrame, right: DataFrame, on: Sequence[str], also: Sequence[str]
) -> DataFrame:
    """Left join on the `on` and `also` columns, partitioning by `on` only.

    Chained joins that share `on` then shuffle `left` once. Spark treats every equality as a join key,
    so the `also` conditions are written as range predicates. `right` should have few rows per `on` key.
    """
    equi_conditions = {key: f"{key} = _other_{key}" for key in on}
    range_conditions = {
        key: f"{key} BETWEEN _other_{key} AND _other_{key}" for key in also
    }
    return _join_on_conditions(left, right, equi_conditions | range_conditions, "left")


def _join_on_conditions(
    left: DataFrame, right: DataFrame, conditions: Mapping[str, str], how: str
) -> DataFrame:
    """Join using one SQL condition per shared column. Conditions refer to the right-side column as `_other_<name>`."""
    right_aliases = {key: f"_other_{key}" for key in conditions}
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join(conditions.values())),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per key: the next power of two above sqrt(shuffle partitions).

    The lookup is replicated to each bucket, so the square root balances spreading a hot key against
    the cost of replication. The result is at least `MIN_SALT_BUCKETS`.
    """
    return max(
        MIN_SALT_BUCKETS,
        1 << isqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length(),
    )


def _salt_sql(spark: SparkSession, spread_by: Sequence[str]) -> str:
    # Unlike modulo, a bit mask is non-nullable, so Spark does not add a null filter that recomputes the hash.
    return f"hash({', '.join(spread_by)}) & {salt_bucket_count(spark) - 1}"


def salt_bucket_bitmap(spark: SparkSession, spread_by: Sequence[str]) -> Column:
    """Return an aggregate expression for `OCCUPIED_COLUMN`, a bitmap of a key's non-empty salt buckets (modulo 64)."""
    return F.expr(f"bit_or(shiftleft(1L, {_salt_sql(spark, spread_by)} & 63))").alias(
        OCCUPIED_COLUMN
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
    small: bool = False,
) -> DataFrame:
    """Join `df` to a smaller `lookup`, salting the join key with a hash of `spread_by`.

    AQE skew handling skips joins whose lookup side is aggregated on the join key, which is the usual
    case here. Salting gives each side its own shuffle, so a bucket that is still too large, such as
    one with many duplicate rows, is split further at runtime. The salt is deterministic, so a
    retried task sends each row to the same partition.

    Lookup rows are replicated to every bucket, or only to the non-empty ones if `lookup` has a
    `salt_bucket_bitmap` column. Spark may broadcast the lookup only if `small` is set, meaning it is
    no larger than the product catalogue regardless of network size.
    """
    spark = df.sparkSession
    df = df.withColumn("_salt", F.expr(_salt_sql(spark, spread_by)))
    lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_bucket_count(spark) - 1}))")
    )
    if OCCUPIED_COLUMN in lookup.columns:
        lookup = lookup.filter(f"getbit({OCCUPIED_COLUMN}, _salt & 63) = 1").drop(
            OCCUPIED_COLUMN
        )
    if not small:
        lookup = hint_shuffle_hash(lookup)
    join_keys = [*on, "_salt"]
    return (
        null_safe_join(df, lookup, join_keys, how)
        if null_safe
        else df.join(lookup, join_keys, how)
    ).drop("_salt")


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    *totals: Column,
    spread_by: Sequence[str],
    small: bool = False,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without moving a whole group to one task.

    `df` is read twice, so its `spread_by` values must be deterministic. See `salted_join` for `small`.
    """
    lookup = df.groupBy(*group_cols).agg(
        *totals, salt_bucket_bitmap(df.sparkSession, spread_by)
    )
    return salted_join(
        df, lookup, group_cols, "left", spread_by=spread_by, null_safe=True, small=small
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    primary_order: Sequence[str],
    secondary_order: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, ordered by `primary_order`, then `secondary_order`.

    To avoid moving a whole group to one task, rows are numbered within each `primary_order` value and then
    offset by the count of preceding rows. `df` is read twice.
    """
    bucket_cols = [*group_cols, *primary_order]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*primary_order)
    ) - F.col("count")
    # A single struct key makes the join null-safe and lets it reuse the window's shuffle.
    bucket_key = F.struct(*bucket_cols).alias("_step")
    offsets_df = hint_sort_merge(
        df.groupBy(*bucket_cols)
        .count()
        .withColumn("_ahead", preceding_count)
        .select(bucket_key, "_ahead")
    )
    numbered_df = df.select("*", bucket_key).withColumn(
        output_col,
        F.row_number().over(Window.partitionBy("_step").orderBy(*secondary_order)),
    )
    return (
        numbered_df.join(offsets_df, "_step")
        .withColumn(output_col, F.col("_ahead") + F.col(output_col))
        .drop("_step", "_ahead")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], key_col: str, value_col: str
) -> DataFrame:
    """Add the `running_total` and `group_total` of `value_col`, ordering each group by MD5(`key_col`).

    The first two hex digits of the hash split a group into 256 buckets. Each bucket is summed separately and
    then offset by the totals of the preceding buckets. `key_col` must be unique within a group.
    """
    df = df.withColumn("_slice", F.substring(F.md5(key_col), 1, 2))
    group_window = Window.partitionBy(*group_cols)
    bucket_total = F.col("_size")
    offsets_df = (
        df.groupBy(*group_cols, "_slice")
        .agg(F.sum(value_col).alias("_size"))
        .withColumn(
            "_before",
            F.sum(bucket_total).over(group_window.orderBy("_slice")) - bucket_total,
        )
        .withColumn("group_total", F.sum(bucket_total).over(group_window))
    )
    bucket_running_total = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(F.md5(key_col), key_col)
    )
    joined_df = null_safe_join(df, offsets_df, [*group_cols, "_slice"], "left")
    return joined_df.withColumn(
        "running_total", F.col("_before") + bucket_running_total
    ).drop("_slice", "_size", "_before")
