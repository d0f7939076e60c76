import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from stockwright.llm.byte_index import (
    IndexSettings,
    choose_anchors,
    find_spanning_edges,
)
from stockwright.llm.jobs import duplicate_groups
from stockwright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    text,
    with_conflicting_columns,
)


def reference_fingerprint(content):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[src] | component_by_node[dst], merged
                )
            )
    return {node: min(component) for node, component in component_by_node.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(content)) for doc_id, content in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    labels = components(fingerprints, find_pairs_within_distance(fingerprints, 4))
    canonical_ids = {}
    for doc_id, value in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        canonical_ids.setdefault(labels[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", canonical_ids.get(labels[value]))
        for doc_id, value in doc_fingerprints
    )


def flip_random_bits(value, num_bits, rng):
    for bit in rng.sample(range(64), num_bits):
        value ^= 1 << bit
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(("width", "matches"), [(0, 1), (1, 2), (2, 4), (3, 4), (2, 8)])
def test_every_set_of_matching_positions_includes_an_anchor(width, matches):
    anchors = choose_anchors(width, matches)
    assert all(
        any(set(anchor) <= set(positions) for anchor in anchors)
        for positions in combinations(range(8), matches)
    )


@pytest.mark.parametrize(
    ("distance", "settings"),
    [
        (4, IndexSettings()),
        (4, IndexSettings(3, 25)),
        (0, IndexSettings()),
        (7, IndexSettings(block_size=300)),
    ],
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, distance, settings):
    rng, fingerprints = random.Random(0), set()
    for cluster_size in [400, *[6] * 100]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            flip_random_bits(centre, rng.randrange(7), rng) for _ in range(cluster_size)
        }
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_spanning_edges(fingerprints_df, distance, settings).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    rng = random.Random(0)
    fingerprints = {
        flip_random_bits(12345, rng.choice([2, 3, 3, 6]), rng) for _ in range(3000)
    }
    edges = find_spanning_edges(
        table(spark, "fingerprint long", [(value,) for value in fingerprints]), 4
    ).collect()
    pairs = find_pairs_within_distance(fingerprints, 4)
    assert len(edges) < 10 * len(fingerprints) < len(pairs) / 10
    assert components(fingerprints, edges) == components(fingerprints, pairs)


def make_near_duplicate_chain():
    """Yield texts that each differ from the previous one by a single word."""
    words = random_words(1, 400)
    for step in range(40):
        words[10 * step] = "changed"
        yield " ".join(words)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d e",
        "A B C D E",
        text(2, 450_000),
        *make_near_duplicate_chain(),
    ]
    rows = [*enumerate(texts, -3), (None, "one"), (None, "all alone"), (0, "one")]
    rows += [(doc_id, "hot") for doc_id in range(99, 400)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "document", "label"
    )
    assert Counter(
        find_near_duplicate_groups(docs).collect()
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    near_duplicate, original = [*make_near_duplicate_chain()][:2]
    expected_rows = [
        (1, original),
        (3, None),
        (5, "twice"),
        (None, "no id"),
        (7, "one id"),
        (7, "two texts"),
        (2, "unrelated"),
    ]
    duplicate_rows = [
        (2, near_duplicate),
        (8, original),
        (None, original),
        (4, ""),
        (5, "twice"),
        (None, "no id"),
    ]
    assert reference_duplicate_groups([(1, original), (2, near_duplicate)]).keys() >= {
        (2, f"{reference_fingerprint(near_duplicate):016x}", 1)
    }
    docs = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows),
        "row",
        "document",
        "stays",
        "count",
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_docs.collect()) == Counter(
        expected_rows
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    ]
    assert Counter(
        duplicate_groups(spark, data_dir / "sf0.01").collect()
    ) == reference_duplicate_groups(rows)
