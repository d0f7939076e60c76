"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
Words and n-grams are keyed by 64-bit hashes. All training n-grams are counted without pruning, so the
model grows with the corpus. The model is sharded: each shard holds its part of the filter and of the
exact word counts used for the unigram baseline.

A model that fits within `broadcast_limit` is broadcast, so scoring needs no shuffle. A larger model stays
distributed, and the distinct n-grams of each group of texts are shuffled to their shards for lookup.
Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stockwright.llm.arrays import (
    to_python_list,
    extend_ngram_hashes,
    looked_up,
    pack_binary_array,
    concat_ranges,
    split_words,
    sum_by_key,
    unpack_binary_array,
)
from stockwright.llm.count_filter import (
    CountFilter,
    dequantize_levels,
    build_filter_cells,
    quantize_counts,
    assign_shards,
)
from stockwright.llm.tasks import prepare_workers, split_text_batches, sanitize_text
from stockwright.session import get_task_count
from stockwright.sources.scratch import materialize

_END_TOKEN_HASH = xxh3_64_intdigest(b" ")
_MIN_SHARDS = 64
_TEXT_BYTES_PER_SHARD = 4 << 20
_TEXT_BYTES_PER_GROUP = 4 << 20
_TOKENS_PER_FLUSH = 2_000_000
# Added to a key's level in a lookup response when an exact count is included. Counts are sent sparsely
# because only words have one, and most keys are not words.
_WORD_FLAG = 128
_KEY_KINDS = ("word", "gram")
_PARTIAL_COUNTS_SCHEMA = (
    "shard long, words binary, word_counts binary, grams binary, gram_counts binary"
)
_SHARD_SCHEMA = "shard long, words binary, counts binary, cells binary, size long, tokens long, types long, mass double"
_LOOKUP_RESPONSE_SCHEMA = "shard long, asker long, counts binary, levels binary"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

Lookup = Callable[[np.ndarray], np.ndarray]


class CorpusStats(NamedTuple):
    """Training token count (`tokens`), vocabulary size (`types`) and token count after quantization (`mass`)."""

    tokens: int
    types: int
    mass: float


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. `table` has one row per non-empty shard."""

    order: int
    shards: int
    totals: CorpusStats
    size_bytes: int
    table: DataFrame


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation: a history seen `c` times gets the weight `weight * c / (c + half_at)`."""

    weight: float = 0.3
    half_at: float = 4.0


def train_ngram_model(
    docs: DataFrame, order: int = 2, *, text_column: str = "text"
) -> NgramModel:
    """Train a model by counting all n-grams of up to `order` tokens in `docs`.

    A null or empty text counts as a single end token. Texts are never truncated, rows are not deduplicated,
    and other columns are ignored. Empty input produces a model that scores every text as 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    prepare_workers(docs.sparkSession)
    texts = docs.select(sanitize_text(text_column).alias("text"))
    shards = max(_MIN_SHARDS, _total_text_bytes(texts) * order // _TEXT_BYTES_PER_SHARD)
    partial_counts = texts.mapInArrow(
        partial(_compute_partial_counts, order=order, shards=shards),
        _PARTIAL_COUNTS_SCHEMA,
    )
    table = materialize(
        _repartition_by_shard(partial_counts).mapInArrow(_build_shards, _SHARD_SCHEMA),
        "ngram-model",
    )
    *totals, num_cells = (
        total or 0
        for total in table.groupBy().sum(*CorpusStats._fields, "size").first()
    )
    return NgramModel(
        order, shards, CorpusStats(*totals), 8 * num_cells + 16 * totals[1], table
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    *,
    broadcast_limit: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its ID, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the text under the model. `base_score` is the log10 probability
    under exact unigram counts with add-one smoothing, and `n_known` is the number of in-vocabulary tokens.

    A null or empty text is scored as a single end token, and texts are never truncated. Null IDs and
    duplicate rows are preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    score_fn = partial(
        _compute_batch_scores,
        order=model.order,
        totals=model.totals,
        smoothing=smoothing,
    )
    strategy = (
        _score_with_broadcast_model
        if model.size_bytes <= broadcast_limit
        else _score_with_sharded_model
    )
    scores = strategy(
        texts, model, score_fn, f"id {texts.dtypes[0][1]}, {_SCORE_SCHEMA}"
    ).withColumnRenamed("id", id_column)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token, for each n, and each token's position in its text.

    The end token of one text doubles as the start token of the next, so n-grams are valid from position n - 2 on.
    """
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(words.distinct.cast(pa.large_binary()))),
        np.uint64,
    )
    lengths = np.bincount(words.rows, minlength=len(texts))
    keys = [np.insert(hashes[words.codes], np.cumsum(lengths), _END_TOKEN_HASH)]
    while len(keys) < order:
        keys.append(extend_ngram_hashes(np.roll(keys[-1], 1), keys[0]))
    return keys, concat_ranges(np.zeros_like(lengths), lengths + 1)


def _repartition_by_shard(df: DataFrame, *order: str) -> DataFrame:
    """Assign shards to partitions round-robin, then sort each partition by shard and the `order` columns.

    Shards are equally sized, so this balances tasks better than hash partitioning.
    """
    partitioned_df = df.repartitionById(
        get_task_count(df.sparkSession), F.col("shard").cast("int")
    )
    return partitioned_df.sortWithinPartitions("shard", *order)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split `batches` at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        for shard, offset, length in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        ):
            yield int(shard), batch.slice(offset, length)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, emitting one packed row per shard on each flush."""
    words, ngrams = [], []
    for batch in split_text_batches(batches):
        keys, positions = _hash_ngrams(batch["text"], order)
        words.append(keys[0])
        ngrams += [
            ngram_keys[positions >= min_position]
            for min_position, ngram_keys in enumerate(keys[1:])
        ]
        if sum(map(len, words)) >= _TOKENS_PER_FLUSH:
            yield _pack_counts_by_shard(words, ngrams, shards)
            words, ngrams = [], []
    if words:
        yield _pack_counts_by_shard(words, ngrams, shards)


def _pack_counts_by_shard(
    words: list[np.ndarray], ngrams: list[np.ndarray], shards: int
) -> pa.RecordBatch:
    keys_by_kind = (
        np.concatenate([np.empty(0, np.uint64), *chunks]) for chunks in (words, ngrams)
    )
    counts_by_kind = [np.unique(keys, return_counts=True) for keys in keys_by_kind]
    shard_ids_by_kind = [assign_shards(keys, shards) for keys, _ in counts_by_kind]
    columns = {"shard": np.union1d(*shard_ids_by_kind)}
    for kind, (keys, counts), shard_ids in zip(
        _KEY_KINDS, counts_by_kind, shard_ids_by_kind
    ):
        offsets = np.append(np.searchsorted(shard_ids, columns["shard"]), len(keys))
        columns |= {
            f"{kind}s": pack_binary_array(keys, offsets),
            f"{kind}_counts": pack_binary_array(counts.astype(np.uint32), offsets),
        }
    return pa.record_batch(columns)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each shard, merging partial counts incrementally so a word seen by every task is held in memory once."""
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        merged_counts = dict.fromkeys(
            _KEY_KINDS, (np.empty(0, np.uint64), np.empty(0, np.int64))
        )
        for _, batch in shard_batches:
            for kind, (keys, counts) in merged_counts.items():
                keys = np.append(
                    keys, unpack_binary_array(batch[f"{kind}s"], np.uint64)[0]
                )
                merged_counts[kind] = sum_by_key(
                    keys,
                    np.append(
                        counts,
                        unpack_binary_array(batch[f"{kind}_counts"], np.uint32)[0],
                    ),
                )
        (words, counts), (ngrams, ngram_counts) = merged_counts.values()
        cells = build_filter_cells(
            np.append(words, ngrams), np.append(counts, ngram_counts)
        )
        totals = CorpusStats(
            int(counts.sum()),
            len(words),
            float(dequantize_levels(quantize_counts(counts)).sum()),
        )
        payload = {
            "words": words.tobytes(),
            "counts": counts.tobytes(),
            "cells": cells.tobytes(),
            "size": len(cells),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, **payload, **totals._asdict()}]
        )


def _compute_batch_scores(
    batch: pa.RecordBatch,
    counts_of: Lookup,
    levels_of: Lookup,
    order: int,
    totals: CorpusStats,
    smoothing: Smoothing,
) -> pa.RecordBatch:
    keys, positions = _hash_ngrams(batch["text"], order)
    words, inverse = np.unique(keys[0], return_inverse=True)
    counts = counts_of(words)[inverse]
    levels = levels_of(words)[inverse]
    probability = (np.minimum(dequantize_levels(levels), totals.mass) + 1) / (
        totals.mass + totals.types + 1
    )
    for min_position, ngram_keys in enumerate(keys[1:]):
        history_levels = np.where(positions >= min_position, np.roll(levels, 1), 0)
        ngrams, inverse = np.unique(ngram_keys, return_inverse=True)
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it removes many false positives.
        levels = np.minimum(
            levels_of(ngrams)[inverse], np.minimum(levels, history_levels)
        )
        history_counts = dequantize_levels(history_levels)
        weight_per_count = smoothing.weight / np.maximum(
            history_counts + smoothing.half_at, 1
        )
        probability = (
            weight_per_count * dequantize_levels(levels)
            + (1 - weight_per_count * history_counts) * probability
        )
    token_metrics = {
        "n_tokens": np.ones(len(counts), np.int64),
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1.0) / (totals.tokens + totals.types + 1)),
        "score": np.log10(probability),
    }
    text_starts = np.flatnonzero(positions == 0)
    return pa.record_batch(
        {"id": batch["id"]}
        | {name: np.add.reduceat(v, text_starts) for name, v in token_metrics.items()}
    )


def _score_with_broadcast_model(
    texts: DataFrame, model: NgramModel, score: Callable, schema: str
) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(_collect_model(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, counts, count_filter = broadcast_model.value
            yield score(batch, partial(looked_up, words, counts), count_filter.levels)

    return texts.mapInArrow(score_batches, schema)


def _collect_model(model: NgramModel) -> tuple[np.ndarray, np.ndarray, CountFilter]:
    """Collect the model's sorted word hashes, word counts and filter to the driver, one partition at a time."""
    sizes = np.zeros((model.shards + 1, 2), np.int64)
    for shard, *shard_sizes in model.table.select("shard", "types", "size").collect():
        sizes[shard + 1] = shard_sizes
    word_offsets, cell_offsets = sizes.cumsum(axis=0).T
    words = np.empty(word_offsets[-1], np.uint64)
    cells = np.empty(cell_offsets[-1], np.uint64)
    counts = np.empty(len(words), np.min_scalar_type(model.totals.tokens))
    for row in model.table.toLocalIterator():
        word_slice = slice(*word_offsets[row.shard : row.shard + 2])
        words[word_slice], counts[word_slice] = np.frombuffer(
            row.words, np.uint64
        ), np.frombuffer(row.counts, np.int64)
        cells[slice(*cell_offsets[row.shard : row.shard + 2])] = np.frombuffer(
            row.cells, np.uint64
        )
    return words, counts, CountFilter(model.shards, 0, cell_offsets, cells)


def _score_with_sharded_model(
    texts: DataFrame, model: NgramModel, score: Callable, schema: str
) -> DataFrame:
    order, shards = model.order, model.shards
    # Materialize to keep the groups and their IDs stable, so lookup responses join back to the right rows.
    bundles = texts.mapInArrow(_bundle_batches, "bundle binary").withColumn(
        "group", F.monotonically_increasing_id()
    )
    groups = materialize(bundles, "grouped-texts", compression="none")

    def get_distinct_keys(text_batches: list[pa.RecordBatch]) -> np.ndarray:
        keys = np.sort(
            np.concatenate(
                [
                    keys
                    for batch in text_batches
                    for keys in _hash_ngrams(batch["text"], order)[0]
                ]
            )
        )
        return keys[np.append(True, keys[1:] != keys[:-1])]

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, bundle in zip(batch["group"], batch["bundle"]):
                keys = get_distinct_keys(_deserialize_bundle(bundle.as_py()))
                shard_ids, offsets = np.unique(
                    assign_shards(keys, shards), return_index=True
                )
                packed_keys = pack_binary_array(keys, np.append(offsets, len(keys)))
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "group": pa.repeat(group_id, len(shard_ids)),
                        "keys": packed_keys,
                    }
                )

    def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        text_batches = _deserialize_bundle(group["bundle"][0].as_py())
        responses = responses.sort_by("shard")
        keys = get_distinct_keys(text_batches)
        flagged_levels = unpack_binary_array(responses["levels"], np.uint8)[0]
        counts_of = partial(
            looked_up,
            keys[flagged_levels >= _WORD_FLAG],
            unpack_binary_array(responses["counts"], np.int64)[0],
        )
        levels_of = partial(looked_up, keys, flagged_levels % _WORD_FLAG)
        return pa.Table.from_batches(
            [score(batch, counts_of, levels_of) for batch in text_batches]
        )

    requests = groups.mapInArrow(
        build_lookup_requests, "shard long, group long, keys binary"
    )
    shards_and_requests = model.table.select(
        "shard", "words", "counts", "cells"
    ).unionByName(requests, allowMissingColumns=True)
    responses = _repartition_by_shard(shards_and_requests, "group").mapInArrow(
        partial(_serve_shard_lookups, shards=shards), _LOOKUP_RESPONSE_SCHEMA
    )
    return (
        groups.groupBy("group")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_group, schema)
    )


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a task's consecutive rows by size rather than by key, and compress each group into one binary value."""
    buffer = []
    for batch in split_text_batches(batches):
        buffer.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffer)
            >= _TEXT_BYTES_PER_GROUP
        ):
            yield _serialize_bundle(buffer)
            buffer = []
    if buffer:
        yield _serialize_bundle(buffer)


def _serialize_bundle(text_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, text_batches[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(text_batches))
    return pa.record_batch({"bundle": [sink.getvalue().to_pybytes()]})


def _deserialize_bundle(bundle: bytes) -> list[pa.RecordBatch]:
    return list(
        pa.ipc.open_stream(bundle, options=pa.ipc.IpcReadOptions(use_threads=False))
    )


def _serve_shard_lookups(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Serve a stream of lookup requests. Each shard's model row must precede the requests for that shard."""
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        words = counts = cells = np.empty(0, np.uint64)
        for _, batch in shard_batches:
            if batch["group"].null_count:
                words, counts, cells = (
                    unpack_binary_array(batch[name][:1], np.uint64)[0]
                    for name in ("words", "counts", "cells")
                )
                batch = batch[1:]
            keys, offsets = unpack_binary_array(batch["keys"], np.uint64)
            levels = CountFilter(
                shards, shard, np.array([0, len(cells)]), cells
            ).levels(keys)
            exact_counts = looked_up(words, counts, keys)
            known_indices = np.flatnonzero(exact_counts)
            levels[known_indices] += _WORD_FLAG
            responses = {
                "counts": pack_binary_array(
                    exact_counts[known_indices], np.searchsorted(known_indices, offsets)
                ),
                "levels": pack_binary_array(levels, offsets),
            }
            yield pa.record_batch(
                {"shard": batch["shard"], "asker": batch["group"], **responses}
            )
