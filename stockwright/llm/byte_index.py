"""Connect 64-bit fingerprints within a small Hamming distance, using an inverted index of positional bytes.

Two fingerprints that differ in at most `d` bits match in at least `8 - d` of their eight bytes. The index
has one posting list per (position, byte). Pairs that share enough posting lists become candidates, which
are then verified by their exact Hamming distance.

A single global index would have only 2,048 posting lists, so it is partitioned into buckets by anchors: a few
sets of byte positions, chosen so that every pair with enough matching bytes matches on at least one full anchor.
Each task indexes the remaining positions of its buckets. It emits a spanning forest rather than all pairs and
skips pairs that are already connected, so a dense cluster of near duplicates takes roughly linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import concat_ranges, compute_run_ids
from stockwright.llm.tasks import prepare_workers
from stockwright.sources.scratch import materialize

_BYTE_POSITIONS = range(8)
_BUCKET_COLUMNS = ("anchor", "anchor_value", "low_block", "high_block")
_MAX_PAIRS_PER_STEP = 1_000_000


@dataclass(frozen=True)
class IndexSettings:
    """Partitioning settings for the index. Neither value affects the resulting connected components."""

    anchor_bytes: int = (
        2  # 3 gives 256x smaller buckets for 3x the shuffle; worthwhile from a billion fingerprints
    )
    block_size: int = (
        100_000  # Larger buckets are split into blocks, and a task processes two blocks at a time
    )


def choose_anchors(width: int, min_matches: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of `width` positions such that any `min_matches` positions contain at least one set."""
    uncovered, anchors = [
        set(positions) for positions in combinations(_BYTE_POSITIONS, min_matches)
    ], []
    while uncovered:
        best = max(
            combinations(_BYTE_POSITIONS, width),
            key=lambda anchor: sum(map(set(anchor).issubset, uncovered)),
        )
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(best)
        ]
        anchors.append(best)
    return anchors


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct `fingerprint`s, connecting them as all pairs within `max_distance` would."""
    if max_distance not in _BYTE_POSITIONS:
        raise ValueError(
            "max_distance must be from 0 to 7, or no byte is certain to be shared"
        )
    prepare_workers(fingerprints_df.sparkSession)
    min_matches = len(_BYTE_POSITIONS) - max_distance
    masks = [
        int.from_bytes(
            bytes(255 * (position in anchor) for position in _BYTE_POSITIONS),
            "little",
            signed=True,
        )
        for anchor in choose_anchors(
            min(settings.anchor_bytes, min_matches - 1), min_matches
        )
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("anchor")
    )
    entries_df = entries_df.withColumn(
        "anchor_value", F.col("fingerprint").bitwiseAND(F.col("anchor"))
    )
    sorted_df = (
        _split_skewed_buckets(entries_df, settings.block_size)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS)
    )
    return sorted_df.mapInArrow(
        partial(_find_bucket_edges, max_distance=max_distance), "a long, b long"
    )


def _split_skewed_buckets(entries_df: DataFrame, block_size: int) -> DataFrame:
    """Split skewed buckets into blocks and replicate their entries so that each pair of blocks is compared once."""
    join_keys = ["anchor", "anchor_value"]
    block_counts_df = entries_df.groupBy(join_keys).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    skewed_df = materialize(block_counts_df.filter("blocks > 1"), "crowded-cells")
    num_blocks = F.coalesce("blocks", F.lit(1))
    replicated_df = entries_df.join(skewed_df, join_keys, "left").select(
        "fingerprint",
        *join_keys,
        F.pmod(F.hash("fingerprint"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    low_block = F.least("own", "other")
    high_block = F.greatest("own", "other")
    return replicated_df.select(
        "fingerprint",
        *join_keys,
        low_block.alias("low_block"),
        high_block.alias("high_block"),
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk the sorted `batches` so that no bucket spans more than one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = int(_compute_bucket_ids(batch).argmax())
        if last_bucket_start:
            yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _compute_bucket_ids(batch: pa.RecordBatch) -> np.ndarray:
    return compute_run_ids(*(batch[name].to_numpy() for name in _BUCKET_COLUMNS))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_buckets(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        is_indexed = batch["anchor"].to_numpy().view(np.uint8).reshape(-1, 8) == 0
        postings = (
            _compute_bucket_ids(batch)[:, None] * 8 + _BYTE_POSITIONS
        ) * 256 + fingerprints.view(np.uint8).reshape(-1, 8)
        roots = _find_component_roots(
            fingerprints.view(np.uint64),
            postings[is_indexed].reshape(len(fingerprints), -1),
            max_distance,
        )
        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
        )


def _find_component_roots(
    fingerprints: np.ndarray, postings: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, given its posting list ids."""
    min_shared = postings.shape[1] - max_distance
    roots = np.arange(len(fingerprints))
    pending = np.arange(len(fingerprints))
    while len(pending) > 1:
        pending = pending[np.argsort(roots[pending], kind="stable")]
        num_probed, left, right, shared_counts = _probe_index(
            postings[pending], roots[pending]
        )
        left = pending[left[shared_counts >= min_shared]]
        right = pending[right[shared_counts >= min_shared]]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
        pending = pending[num_probed:]
    return roots


def _probe_index(
    postings: np.ndarray, roots: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Probe the index with as many leading rows as `_MAX_PAIRS_PER_STEP` allows. Rows must be sorted by `roots`.

    Returns the number of rows probed, the left and right indices of their candidate pairs with rows in later
    components, and the number of posting lists each pair shares.
    """
    order = np.argsort(postings, axis=None, kind="stable")
    rows = order // postings.shape[1]
    list_ids = postings.ravel()[order]
    runs = compute_run_ids(list_ids), compute_run_ids(list_ids, roots[rows])
    list_end, component_end = (
        np.cumsum(np.bincount(run_ids))[run_ids] for run_ids in runs
    )
    candidate_counts = list_end - component_end
    num_probed = max(
        1,
        int(
            np.searchsorted(
                np.cumsum(np.bincount(rows, candidate_counts)),
                _MAX_PAIRS_PER_STEP,
                "right",
            )
        ),
    )
    candidate_counts[rows >= num_probed] = 0
    pair_keys = (
        np.repeat(rows, candidate_counts) * len(roots)
        + rows[concat_ranges(component_end, candidate_counts)]
    )
    pair_keys, shared_counts = np.unique(pair_keys, return_counts=True)
    return num_probed, *np.divmod(pair_keys, len(roots)), shared_counts


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) pair using union-find and return the updated `roots`."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
