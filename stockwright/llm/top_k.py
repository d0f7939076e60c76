"""Exact top-k search by inner product, using distributed histogram selection.

Queries are broadcast in size-bounded blocks, and candidates are never shuffled. For each block, every pass
scores all candidates and aggregates one histogram per query over the range known to contain its k-th
score. The bin containing that score becomes the next pass's range. A final pass keeps scores at or above
the k-th. Scores are recomputed in each pass instead of being stored, so that only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.arrays import concat_ranges
from stockwright.llm.tasks import collect_in_blocks, prepare_workers
from stockwright.sources.scratch import create_scratch_folder

SCORE_LIMIT = 2**62 - 1
_MAX_EXACT_DOUBLE_INT = 2**53
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_SCORES_PER_STEP = 1 << 20


class _QueryBlock(NamedTuple):
    """A block of queries. Each query's k-th score is the `rank`-th highest in the range [`low`, `high`]."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rank: np.ndarray

    def bin_widths(self, bins: int) -> np.ndarray:
        return (self.high - self.low) // bins + 1


def top_k_by_inner_product(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    bins: int = 256,
    block_bytes: int = 32 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top `k` candidates per query, or all if fewer: `query_id`, `rank` (from 1), `vec_id`, `score`.

    Each component `x` is quantized to the integer `floor(scale * x)`, so scores are exact; they saturate at
    `SCORE_LIMIT`. Ties are broken by the smaller id, and candidates with the query's own id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter or empty
    vectors are zero-padded. Duplicate candidates are ranked separately, and duplicate queries are deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or bins < 2 or scale <= 0:
        raise ValueError(
            "k and scale must be positive, and there must be at least two bins"
        )
    spark = candidates.sparkSession
    prepare_workers(spark)
    candidates, queries = (
        _filter_valid_vectors(df, id_column, vector_column, scale)
        for df in (candidates, queries)
    )
    max_component = (
        scale * (candidates.agg(F.max(_max_abs_component())).first()[0] or 0) + 1
    )
    results_path = f"{create_scratch_folder(spark, 'top-k')}/rows"
    spark.createDataFrame([], _RESULT_SCHEMA).limit(0).write.parquet(results_path)
    for rows in collect_in_blocks(
        queries.distinct(), 8 * (F.size("vector") + bins), block_bytes
    ):
        vectors = _quantize_vectors(
            pa.array([row.vector for row in rows], pa.list_(pa.float64())), scale
        )
        score_bounds = np.array(
            [
                min(int(norm) * int(max_component + 1), SCORE_LIMIT)
                for norm in _compute_l1_norms(vectors)
            ]
        )
        block = _QueryBlock(
            np.array([row.id for row in rows]),
            vectors,
            -score_bounds,
            score_bounds,
            np.full(len(rows), k),
        )
        _locate_kth_scores(candidates, block, scale, bins)
        broadcast_block = spark.sparkContext.broadcast(block)
        select_top_k = partial(
            _select_partition_top_k, shared=broadcast_block, scale=scale, k=k
        )
        local_top_k_df = candidates.mapInArrow(
            select_top_k, "query long, query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = local_top_k_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
        top_k_df.write.parquet(results_path, mode="append")
        broadcast_block.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def _max_abs_component() -> Column:
    return F.coalesce(
        F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))),
        F.lit(0.0),
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    non_null_df = df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    ).dropna()
    # Spark orders NaN above infinity.
    is_finite = _max_abs_component() * scale < float("inf")
    return non_null_df.filter(
        is_finite & (F.size(F.array_compact("vector")) == F.size("vector"))
    )


def _locate_kth_scores(
    candidates: DataFrame, block: _QueryBlock, scale: float, bins: int
) -> None:
    """Narrow each query's range in place until it is a single value or contains no score below the k-th."""
    pending = np.arange(len(block.ids))
    while len(pending):
        pending_block = _QueryBlock(*(column[pending] for column in block))
        broadcast_block = candidates.sparkSession.sparkContext.broadcast(pending_block)
        build_histograms = partial(
            _build_histograms, shared=broadcast_block, scale=scale, bins=bins
        )
        local_histograms_df = candidates.mapInArrow(
            build_histograms, "query long, rank long, bin long, scores long"
        )
        histograms_df = local_histograms_df.groupBy("query", "rank", "bin").agg(
            F.sum("scores").alias("scores")
        )
        cumulative_count = F.sum("scores").over(
            Window.partitionBy("query").orderBy(F.desc("bin"))
        )
        ranked_df = histograms_df.withColumn(
            "rank", F.col("rank") - cumulative_count + F.col("scores")
        )
        # A query with fewer than k candidates has no matching bin and keeps its full range.
        kth_bin_rows = ranked_df.filter(
            F.col("rank").between(1, F.col("scores"))
        ).collect()
        broadcast_block.destroy()
        query_index, rank, kth_bin, bin_count = (
            np.array(kth_bin_rows, np.int64).reshape(-1, 4).T
        )
        width, pending = (
            pending_block.bin_widths(bins)[query_index],
            pending[query_index],
        )
        block.low[pending] += kth_bin * width
        block.high[pending] = np.minimum(
            block.high[pending], block.low[pending] + width - 1
        )
        block.rank[pending] = rank
        pending = pending[(width > 1) & (rank < bin_count)]


def _quantize_vectors(
    vectors: pa.Array, scale: float, dim: int | None = None
) -> np.ndarray:
    """Quantize vectors into an integer-valued matrix, padded or truncated to `dim` columns (default: the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    matrix = np.zeros((len(vectors), lengths.max(initial=0) if dim is None else dim))
    clipped_lengths = np.minimum(lengths, matrix.shape[1])
    values = vectors.flatten().to_numpy()[
        concat_ranges(np.cumsum(lengths) - lengths, clipped_lengths)
    ]
    matrix[np.arange(matrix.shape[1]) < clipped_lengths[:, None]] = np.floor(
        scale * values
    )
    return matrix


def _compute_l1_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L1 norm, with component magnitudes capped at `SCORE_LIMIT`, where scores saturate."""
    return np.minimum(np.abs(vectors), SCORE_LIMIT).sum(axis=1)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, falling back to Python integers where it could lose precision."""
    l1_norms = _compute_l1_norms(queries)
    max_components = np.minimum(np.abs(candidates).max(axis=1, initial=0), SCORE_LIMIT)
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries @ candidates.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    for query_index in np.flatnonzero(
        l1_norms * max_components.max() >= _MAX_EXACT_DOUBLE_INT
    ):
        is_large = l1_norms[query_index] * max_components >= _MAX_EXACT_DOUBLE_INT
        scores[query_index, is_large] = np.clip(
            to_int(candidates[is_large]) @ to_int(queries[query_index]),
            -SCORE_LIMIT,
            SCORE_LIMIT,
        )
    return scores


def _score_candidates(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of candidate ids, ascending within each chunk, and their scores against every query."""
    chunk_size = max(1, _SCORES_PER_STEP // max(block.vectors.shape))
    for batch in batches:
        batch = batch.sort_by("id")
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            vectors = _quantize_vectors(chunk["vector"], scale, block.vectors.shape[1])
            yield chunk["id"].to_numpy(), _inner_products(block.vectors, vectors)


def _filter_by_min_score(
    block: _QueryBlock, ids: np.ndarray, scores: np.ndarray, min_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate id and score of pairs at or above the query's minimum score.

    Self-matches are excluded. Pairs are ordered by query, then by candidate id.
    """
    query_index, candidate_index = np.divmod(
        np.flatnonzero(scores >= min_scores[:, None]), len(ids)
    )
    not_self = ids[candidate_index] != block.ids[query_index]
    return (
        query_index[not_self],
        ids[candidate_index[not_self]],
        scores[query_index, candidate_index][not_self],
    )


def _build_histograms(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: float, bins: int
) -> Iterator[pa.RecordBatch]:
    """Build a score histogram per query for one partition.

    The global k-th score is at least the partition's own, so bins below the local k-th score are pruned.
    """
    block = shared.value
    counts = np.zeros((len(block.ids), bins), np.int64)
    widths = block.bin_widths(bins)

    def find_cutoff_bins() -> np.ndarray:
        reverse_cumsum = np.cumsum(counts[:, :0:-1], axis=1)
        return (reverse_cumsum >= block.rank[:, None]).sum(axis=1)

    min_scores = block.low
    for step, (ids, scores) in enumerate(_score_candidates(batches, block, scale), 1):
        query_index, _, score = _filter_by_min_score(block, ids, scores, min_scores)
        in_range = score <= block.high[query_index]
        query_index = query_index[in_range]
        score = score[in_range]
        np.add.at(
            counts.ravel(),
            query_index * bins
            + (score - block.low[query_index]) // widths[query_index],
            1,
        )
        if step.bit_count() == 1:
            min_scores = block.low + find_cutoff_bins() * widths
    query_index, bin_index = np.nonzero(
        (counts > 0) & (np.arange(bins) >= find_cutoff_bins()[:, None])
    )
    yield pa.record_batch(
        {
            "query": query_index,
            "rank": block.rank[query_index],
            "bin": bin_index,
            "scores": counts[query_index, bin_index],
        }
    )


def _select_partition_top_k(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's pairs at or above their query's k-th score, at most `k` per query even with ties."""
    block = shared.value
    top_pairs = np.empty((3, 0), np.int64)
    for ids, scores in _score_candidates(batches, block, scale):
        query_index, vec_id, score = _filter_by_min_score(block, ids, scores, block.low)
        # Among ties, only the k smallest ids can make the top k. Ids are ordered within a chunk, so no sort is needed.
        ties = np.flatnonzero(score == block.low[query_index])
        excess_ties = ties[k:][query_index[ties[k:]] == query_index[ties[:-k]]]
        if len(query_index):
            top_pairs = np.hstack(
                [
                    top_pairs,
                    np.delete([query_index, vec_id, score], excess_ties, axis=1),
                ]
            )
        if top_pairs.shape[1] > 2 * k * len(block.ids):
            top_pairs = _top_k_per_query(top_pairs, k)
    query_index, vec_id, score = _top_k_per_query(top_pairs, k)
    yield pa.record_batch(
        {
            "query": query_index,
            "query_id": block.ids[query_index],
            "vec_id": vec_id,
            "score": score,
        }
    )


def _top_k_per_query(pairs: np.ndarray, k: int) -> np.ndarray:
    """Keep the top `k` pairs per query. The three rows of `pairs` are query indices, candidate ids and scores."""
    query_index, vec_id, score = pairs
    order = np.lexsort((vec_id, -score, query_index))
    ranks = np.arange(len(order)) - np.searchsorted(
        query_index[order], query_index[order]
    )
    return pairs[:, order[ranks < k]]
