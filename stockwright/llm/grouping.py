"""Skew-resistant joins and connected components for data with hot keys or very large components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.session import get_task_count
from stockwright.sources.scratch import materialize

# A star graph contracts in two steps under a fixed node ordering, but a long path needs the ordering reseeded.
_STEPS_PER_ORDER = 4


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join `df`, whose keys may be skewed, with `lookup_df`, which has one row per key.

    Rows are salted by hashing `salt_columns` into one bucket per task, and each lookup row is replicated
    only to the buckets where its key occurs. `df` is read twice, so it should be narrow or materialized.
    """
    salted_df = df.withColumn(
        "key_slice",
        F.pmod(F.xxhash64(*salt_columns), F.lit(get_task_count(df.sparkSession))),
    )
    replicated_df = (
        salted_df.select(*join_keys, "key_slice")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "key_slice"], "left").drop(
        "key_slice"
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `label`) for every node in `edges_df` (`a`, `b`), where `label` is a node of its component.

    Uses randomized contraction: each node is relabeled to the first of itself and its neighbors in hash
    order, until no edges remain. This takes a logarithmic number of steps, each on a smaller graph. Both
    sides of every join are materialized, which tolerates executor loss and lets adaptive query execution
    split the skewed partitions of high-degree nodes.
    """
    mappings = []
    while not edges_df.isEmpty():
        seed = F.lit(len(mappings) // _STEPS_PER_ORDER)
        endpoints = [
            F.struct(
                F.xxhash64(endpoint, seed).alias("place"), F.col(endpoint).alias("name")
            )
            for endpoint in "ab"
        ]
        candidates_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        mapping_df = materialize(
            candidates_df.groupBy("node").agg(F.min("first")["name"].alias("label")),
            "contraction",
        )
        mappings.append(mapping_df)
        for endpoint, other in ("ab", "ba"):
            edges_df = edges_df.join(
                mapping_df.toDF(endpoint, "label"), endpoint
            ).select(F.col("label").alias(endpoint), other)
        remaining_df = edges_df.filter(F.col("a") != F.col("b"))
        edges_df = materialize(
            remaining_df.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            "links",
        )
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "label")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(labels_df.toDF("label", "final"), "label", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels_df
