"""Tests for text chunking, block-wise collection, salted joins and connected components."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from stockwright.llm.grouping import salted_left_join, find_connected_components
from stockwright.llm.tasks import (
    MAX_CHUNK_BYTES,
    collect_in_blocks,
    iter_chunk_slices,
    sanitize_text,
)
from tests.llm.samples import table


def test_chunks_cover_all_texts_with_bounded_size():
    texts = pa.array(
        ["", "x" * (3 * MAX_CHUNK_BYTES), *["y" * (MAX_CHUNK_BYTES // 3)] * 7, ""]
    )
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[:-1])) <= MAX_CHUNK_BYTES for chunk in chunks)


def test_malformed_bytes_become_replacement_characters(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert malformed_df.select(sanitize_text("text")).first()[0] == "a\ufffdb"


def test_blocks_contain_each_row_once_within_size_limit(spark):
    rows = [(number, 50 if number == 7 else number % 5) for number in range(60)]
    blocks = list(
        collect_in_blocks(
            table(spark, "number long, size long", rows[::-1]), F.col("size"), 20
        )
    )
    assert [(row.number, row.size) for block in blocks for row in block] == rows
    assert all(
        len(block) == 1 or sum(row.size for row in block) <= 20 for block in blocks
    )


def test_salted_join_matches_left_join_and_spreads_hot_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 6000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = (
        salted_left_join(skewed_df, lookup_df, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined) == list(range(6000))
    assert all(row.value == (None if row.key % 3 else -row.key) for row in joined)
    assert max(Counter(row.task for row in joined).values()) < 3000


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    expected: list[set] = []
    for edge in edges:
        overlapping = [component for component in expected if component & set(edge)]
        expected = [
            component for component in expected if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    labels = dict(
        find_connected_components(table(spark, "a long, b long", edges)).collect()
    )
    assert len(labels) == sum(map(len, expected))
    assert all(
        {labels[node] for node in component} == {labels[min(component)]} <= component
        for component in expected
    )
