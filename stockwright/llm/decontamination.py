"""Detect benchmark items in training documents, including reworded or truncated copies.

Texts are tokenized into words (runs of letters and digits), ignoring case, punctuation and Unicode
compatibility forms. The first pass over the corpus counts the frequencies of the benchmark's words. An
item's seeds are its word pairs with at most one word between them, excluding the most common pairs according
to those counts. The second pass looks up the seeds and aligns the passages around the hits (Smith-Waterman).

Seed filtering causes no false negatives. After its first match, an alignment's score increases only where
a match follows the previous one with at most one word between them, in both item and passage. The pruned
pairs contribute at most half of the minimum score, so a passage whose hits cannot supply the rest is skipped.

Pruning by frequency is therefore only an optimization: an item is found regardless of the other benchmark
items or how often it has leaked. Items are broadcast in size-bounded blocks; document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stockwright.llm.arrays import EncodedWords, concat_ranges, split_words
from stockwright.llm.tasks import (
    collect_in_blocks,
    apply_text_udf,
    prepare_workers,
    split_text_batches,
    sanitize_text,
)
from stockwright.sources.scratch import materialize

# Per-word alignment scores.
MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum score gain of a match, by distance from the previous match. More distant matches gain nothing.
_GAIN_BY_DISTANCE = dict(enumerate(range(MATCH, 0, max(MISMATCH, GAP)), 1))
_SHORT_ITEM_THRESHOLD = 6
_MAX_HITS_PER_CHUNK = 1 << 19
_UNKNOWN_WORD_ID = 0


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for reporting an alignment as contamination. Scores are in units of matching words."""

    min_similarity: float = 0.5  # minimum fraction of the exact-match score
    min_words: int = 8  # minimum score; shorter items must match in full
    enough_words: int = 13  # score that is sufficient regardless of item length
    rare_bits: float = (
        20  # items under six words with lower total surprisal are skipped as common phrases
    )
    block_bytes: int = 16 << 20  # bytes of item text indexed and broadcast per block


class _Seeds(NamedTuple):
    """Seed word pairs with their item indices (`owners`, ascending) and maximum score `gains`.

    Hits on item `i` must gain at least `wanted[i]` in total for a passage to be a candidate.
    """

    keys: np.ndarray
    owners: np.ndarray
    gains: np.ndarray
    wanted: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Index for a block of items. Item `i` is `words[bounds[i]:bounds[i + 1]]`, with minimum score `needed[i]`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray
    seeds: _Seeds


class Alignment(NamedTuple):
    """A local alignment's `score` and its word span in the passage, from `start` to `end` (exclusive)."""

    score: int
    start: int
    end: int


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item from `items_df` (`item_id`, `text`) found in it.

    The output columns are the document ID, `item_id`, the alignment `score`, `similarity` (1 for an exact
    match), and the matched word span from `start_word` to `end_word` (exclusive). If an item matches more
    than once, the highest-scoring match is reported, with ties going to the first.

    Null or empty texts never match, on either side, and long texts are searched in full. Items under six
    words are reported only if they are unlikely to occur by chance, and single-word items never are.
    Null IDs pass through, duplicate documents are each reported, and duplicate items are deduplicated.
    Extra columns are ignored, and empty input yields no rows.
    """
    texts = docs_df.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    id_fields = (
        f"id {texts.dtypes[0][1]}, item_id {items_df.select('item_id').dtypes[0][1]}"
    )
    schema = (
        f"{id_fields}, score long, similarity double, start_word long, end_word long"
    )
    match_dfs = [
        texts.mapInArrow(partial(_find_matches_in_batches, shared=index), schema)
        for index in _broadcast_indexes(texts, items_df, settings)
    ]
    matches_df = (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else docs_df.sparkSession.createDataFrame([], schema)
    )
    return matches_df.withColumnRenamed("id", id_column)


def remove_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs_df` that `find_contamination` would flag, preserving all columns.

    Rows are filtered on their text alone, so null or duplicate IDs have no effect. Null and empty texts are kept.
    """
    texts = docs_df.select(sanitize_text(text_column).alias("text"))
    for block_idx, index in enumerate(_broadcast_indexes(texts, items_df, settings)):
        # Materialize between blocks so that a task never holds more than one index in memory.
        docs_df = materialize(docs_df, "decontaminated") if block_idx else docs_df
        is_clean = partial(_is_clean, shared=index)
        docs_df = docs_df.where(
            apply_text_udf(docs_df.sparkSession, is_clean, text_column, "boolean")
        )
    return docs_df


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment of two word ID sequences, or None if it scores below `min_score`."""
    score, item_end, end = _smith_waterman_max(item, passage)
    if score < min_score:
        return None
    _, _, length = _smith_waterman_max(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _smith_waterman_max(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum Smith-Waterman score with its row and column, keeping only one matrix row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best


def _tokenize_words(texts: pa.Array) -> EncodedWords:
    """Tokenize `texts` into normalized runs of letters and digits. Han and kana are split per character."""
    raw_tokens = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.distinct, "NFKD"))
    delimited = pc.replace_substring_regex(
        normalized, r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN]", r" \1 "
    )
    subtokens = split_words(delimited)
    counts = np.bincount(subtokens.rows, minlength=len(raw_tokens.distinct))
    indices = concat_ranges(
        (np.cumsum(counts) - counts)[raw_tokens.codes], counts[raw_tokens.codes]
    )
    return EncodedWords(
        subtokens.distinct,
        subtokens.codes[indices],
        np.repeat(raw_tokens.rows, counts[raw_tokens.codes]),
    )


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts` as a flat array of one-based `vocabulary` IDs, and return it with each text's offsets."""
    words = _tokenize_words(texts)
    word_ids = pc.fill_null(
        pc.add(pc.index_in(words.distinct, vocabulary), 1), _UNKNOWN_WORD_ID
    ).to_numpy()
    return word_ids.astype(np.uint32)[words.codes], np.searchsorted(
        words.rows, np.arange(len(texts) + 1)
    )


def _extract_word_pairs(
    words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, keys and gains of in-vocabulary word pairs close enough within a text to add to the score."""
    is_known = words != _UNKNOWN_WORD_ID
    rows = _word_row_indices(bounds)
    starts, keys, gains = [], [], []
    for distance, gain in _GAIN_BY_DISTANCE.items():
        positions = np.flatnonzero(
            is_known[:-distance]
            & is_known[distance:]
            & (rows[:-distance] == rows[distance:])
        )
        starts.append(positions)
        keys.append(
            words[positions].astype(np.uint64) << 32 | words[positions + distance]
        )
        gains.append(np.full(len(positions), gain, np.int8))
    return np.concatenate(starts), np.concatenate(keys), np.concatenate(gains)


def _word_row_indices(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def _broadcast_indexes(
    texts: DataFrame, items_df: DataFrame, settings: MatchSettings
) -> Iterator[Broadcast]:
    spark = texts.sparkSession
    prepare_workers(spark)
    items_df = items_df.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    for block in collect_in_blocks(
        items_df, F.octet_length("text") + 1, settings.block_bytes
    ):
        item_texts = pa.array([item.text for item in block], pa.string())
        vocabulary = _tokenize_words(item_texts).distinct
        words, bounds = _encode_words(item_texts, vocabulary)
        min_scores = _compute_min_scores(np.diff(bounds), settings)
        seeds = _select_rare_seeds(
            words,
            bounds,
            min_scores,
            _compute_surprisal(texts, vocabulary),
            settings.rare_bits,
        )
        item_ids = pa.array(
            [item[0] for item in block], to_arrow_type(items_df.schema[0].dataType)
        )
        yield spark.sparkContext.broadcast(
            _BenchmarkIndex(item_ids, vocabulary, words, bounds, min_scores, seeds)
        )


def _compute_min_scores(lengths: np.ndarray, settings: MatchSettings) -> np.ndarray:
    """Return the minimum alignment score for items of the given `lengths`. A single shared word never qualifies."""
    similarity_threshold = np.minimum(
        settings.min_similarity * lengths, settings.enough_words
    )
    return np.maximum(
        MATCH
        * np.maximum(similarity_threshold, np.minimum(settings.min_words, lengths)),
        MATCH + 1,
    )


def _compute_surprisal(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the surprisal in bits of each word ID, based on its corpus frequency."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)
    vocab_size = len(vocabulary) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts = np.zeros(vocab_size, np.int64)
        for batch in split_text_batches(batches):
            word_counts += np.bincount(
                _encode_words(batch["text"], broadcast_vocab.value)[0],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"word": np.flatnonzero(word_counts), "seen": word_counts[word_counts > 0]}
        )

    counts = np.zeros(vocab_size)
    partition_counts_df = texts.select("text").mapInArrow(
        count_words, "word long, seen long"
    )
    for word_id, count in partition_counts_df.groupBy("word").sum("seen").collect():
        counts[word_id] += count
    return np.log2((counts.sum() + 1) / (counts + 1))


def _select_rare_seeds(
    words: np.ndarray,
    bounds: np.ndarray,
    min_scores: np.ndarray,
    surprisal: np.ndarray,
    rare_bits: float,
) -> _Seeds:
    """Select each item's word pairs as seeds, pruning the most common ones worth up to half its minimum score.

    Items classified as common phrases get no seeds.
    """
    word_bits = surprisal[words]
    rows = _word_row_indices(bounds)
    is_common_phrase = (np.diff(bounds) < _SHORT_ITEM_THRESHOLD) & (
        np.bincount(rows, word_bits, len(min_scores)) < rare_bits
    )
    starts, keys, gains = _extract_word_pairs(words, bounds)
    order = np.lexsort(
        (word_bits[starts] + surprisal[keys.astype(np.uint32)], rows[starts])
    )
    keys = keys[order]
    item_indices = rows[starts[order]]
    gains = gains[order]
    cumulative_gains = np.concatenate([[0], np.cumsum(gains)])
    is_pruned = (
        cumulative_gains[1:]
        - cumulative_gains[np.searchsorted(item_indices, item_indices)]
        <= ((min_scores - MATCH) / 2)[item_indices]
    )
    min_gains = (
        min_scores
        - MATCH
        - np.bincount(item_indices[is_pruned], gains[is_pruned], len(min_scores))
    )

    selected = np.flatnonzero(~is_pruned & ~is_common_phrase[item_indices])
    selected = selected[
        np.lexsort((-gains[selected], keys[selected], item_indices[selected]))
    ]
    # Deduplicate pairs within each item, keeping the highest gain.
    selected = np.delete(
        selected,
        np.flatnonzero(
            (np.diff(keys[selected]) == 0) & (np.diff(item_indices[selected]) == 0)
        )
        + 1,
    )
    return _Seeds(keys[selected], item_indices[selected], gains[selected], min_gains)


def _find_seed_hits(
    words: np.ndarray, bounds: np.ndarray, seeds: _Seeds
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the item indices, positions and gains of all seed hits, sorted by item and position.

    Items are processed in chunks to bound memory usage.
    """
    starts, keys, gains = _extract_word_pairs(words, bounds)
    order = np.argsort(keys)
    starts = starts[order]
    keys = keys[order]
    gains = gains[order]
    first_hits = np.searchsorted(keys, seeds.keys)
    hit_counts = np.searchsorted(keys, seeds.keys, "right") - first_hits
    matched = np.flatnonzero(hit_counts)
    item_offsets = (np.cumsum(hit_counts[matched]) - hit_counts[matched])[
        np.searchsorted(seeds.owners[matched], seeds.owners[matched])
    ]
    for low, high in pairwise(
        [
            *np.unique(item_offsets // _MAX_HITS_PER_CHUNK, return_index=True)[1],
            len(matched),
        ]
    ):
        chunk = matched[low:high]
        seed_idx = np.repeat(chunk, hit_counts[chunk])
        pair_idx = concat_ranges(first_hits[chunk], hit_counts[chunk])
        order = np.argsort(
            seeds.owners[seed_idx].astype(np.int64) * len(words) + starts[pair_idx]
        )
        seed_idx = seed_idx[order]
        pair_idx = pair_idx[order]
        yield seeds.owners[seed_idx], starts[pair_idx], np.minimum(
            seeds.gains[seed_idx], gains[pair_idx]
        )


def _find_candidate_passages(
    words: np.ndarray, bounds: np.ndarray, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, item index, start, end) for each passage with enough seed hits. Offsets refer to `words`."""
    # In any longer alignment, the gap penalties would exceed the maximum total match score.
    max_spans = np.diff(index.bounds) * (1 + MATCH // -GAP)
    word_rows = _word_row_indices(bounds)
    for hit_items, positions, gains in _find_seed_hits(words, bounds, index.seeds):
        is_boundary = (
            (np.diff(hit_items) != 0)
            | (np.diff(word_rows[positions]) != 0)
            | (np.diff(positions) > max_spans[hit_items[1:]])
        )
        first = np.flatnonzero(np.append(True, is_boundary))
        last = np.flatnonzero(np.append(is_boundary, True))
        is_candidate = (
            np.add.reduceat(gains, first, dtype=np.int64)
            >= index.seeds.wanted[hit_items[first]]
        )
        first = first[is_candidate]
        last = last[is_candidate]
        rows = word_rows[positions[first]]
        item_indices = hit_items[first]
        starts = np.maximum(positions[first] - max_spans[item_indices], bounds[rows])
        ends = np.minimum(positions[last] + max_spans[item_indices], bounds[rows + 1])
        yield from zip(
            rows.tolist(), item_indices.tolist(), starts.tolist(), ends.tolist()
        )


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score by treating every passage word found in the item as a match."""
    prefix_sums = np.append(
        0, np.cumsum(np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP)))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _copies(
    texts: pa.Array, index: _BenchmarkIndex
) -> dict[tuple[int, int], Alignment]:
    """Return the best alignment for each matching text and item, keyed by (row, item index)."""
    words, bounds = _encode_words(texts, index.vocabulary)
    best_alignments = {}
    for row, item_idx, start, end in _find_candidate_passages(words, bounds, index):
        item = index.words[index.bounds[item_idx] : index.bounds[item_idx + 1]]
        passage = words[start:end]
        min_score = (
            best_alignments[row, item_idx].score + 1
            if (row, item_idx) in best_alignments
            else index.needed[item_idx]
        )
        if _score_upper_bound(item, passage) >= min_score and (
            alignment := align(item, passage, min_score)
        ):
            offset = start - int(bounds[row])
            best_alignments[row, item_idx] = Alignment(
                alignment.score, offset + alignment.start, offset + alignment.end
            )
    return best_alignments


def _find_matches_in_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        index = shared.value
        if matches := sorted(
            (*key, *alignment)
            for key, alignment in _copies(batch["text"], index).items()
        ):
            rows, item_indices, scores, starts, ends = np.array(matches, np.int64).T
            similarity = scores / (
                MATCH * (index.bounds[item_indices + 1] - index.bounds[item_indices])
            )
            columns = [
                batch["id"].take(rows),
                index.item_ids.take(item_indices),
                scores,
                similarity,
                starts,
                ends,
            ]
            yield pa.record_batch(
                columns,
                names=[
                    "id",
                    "item_id",
                    "score",
                    "similarity",
                    "start_word",
                    "end_word",
                ],
            )


def _is_clean(texts: pa.Array, shared: Broadcast) -> pa.Array:
    clean_mask = np.ones(len(texts), bool)
    clean_mask[[row for row, _ in _copies(texts, shared.value)]] = False
    return pa.array(clean_mask)
