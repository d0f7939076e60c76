"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stockwright.llm.arrays import (
    to_python_list,
    pack_binary_array,
    concat_ranges,
    unpack_binary_array,
)
from stockwright.llm.tasks import prepare_workers, split_text_batches, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize `docs` into one row per piece: the document id, `piece` (zero-based), `start`, `length` and `ids`.

    Each document is encoded with the given `tokenizers` file and terminated with `end_id`. Only documents
    longer than `capacity` are split: the first piece holds the remainder and the rest are full-length.
    `start` is the piece's token offset in the document, and `ids` holds little-endian unsigned 32-bit integers.

    A null or empty text produces only `end_id`, and long texts are never truncated. Null document ids pass
    through, duplicate rows are tokenized separately, other columns are ignored, and empty input returns an
    empty DataFrame. The tokenizer file is read on the driver and broadcast, so executors need no copy.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids, offsets = _get_encoder(broadcast_definition.value).encode(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    texts_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = (
        f"id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    piece_tokens = pack_binary_array(
        token_ids, np.cumulative_sum(length, include_initial=True)
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        piece_tokens,
    ]
    return pa.record_batch(columns, names=["id", "piece", "start", "length", "ids"])


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the result.

    A byte-level BPE always starts a new token at a space that precedes a visible character, so texts can
    safely be split there. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._opens_word = _build_word_start_mask(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        # A byte-level token has one character per input byte.
        token_sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(token.content.encode())
        self._token_sizes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._opens_word.any():
            return self._encode_whole(texts)
        text_bytes, text_offsets = unpack_binary_array(texts, np.uint8)
        split_points = np.sort(
            np.concatenate([text_offsets, self._safe_cuts(text_bytes)]), kind="stable"
        )
        words = pack_binary_array(text_bytes, split_points).dictionary_encode()
        encoded = pa.array(
            list(map(self._known.get, to_python_list(words.dictionary))), pa.binary()
        )
        encoded = pc.replace_with_mask(
            encoded,
            encoded.is_null(),
            self._learn(words.dictionary.filter(encoded.is_null())),
        )
        token_ids, word_offsets = unpack_binary_array(
            encoded.take(words.indices), TOKEN_ID_DTYPE
        )
        return token_ids, word_offsets[np.searchsorted(split_points, text_offsets)]

    def _safe_cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        space_positions = np.flatnonzero(text_bytes[:-1] == ord(" "))
        return space_positions[self._opens_word[text_bytes[space_positions + 1]]]

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached `words` and cache the short ones if there is room.

        Words are concatenated to reduce tokenizer calls, and the token ids are split back by byte offset.
        """
        word_bytes, offsets = unpack_binary_array(words, np.uint8)
        joins_previous = np.isin(offsets, self._safe_cuts(word_bytes)) & (
            np.diff(offsets, append=offsets[-1]) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        token_ids, _ = self._encode_whole(
            pack_binary_array(word_bytes, offsets[~joins_previous]).cast(pa.string())
        )
        encoded = pack_binary_array(
            token_ids,
            np.searchsorted(np.cumsum(self._token_sizes[token_ids]), offsets, "right"),
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            is_short = np.diff(offsets) <= _MAX_CACHED_WORD_LENGTH
            self._known.update(
                zip(
                    to_python_list(words.filter(is_short)),
                    to_python_list(encoded.filter(is_short)),
                )
            )
        return encoded

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in to_python_list(texts)
        )
        token_ids = pa.array(id_lists, pa.list_(pa.uint32()))
        return token_ids.values.to_numpy().astype(
            TOKEN_ID_DTYPE
        ), token_ids.offsets.to_numpy().astype(np.int64)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space is guaranteed to start a new token."""
    mask = np.zeros(256, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    preserves_bytes = tokenizer.normalizer is None and not any(
        token.lstrip or token.rstrip for token in added_tokens
    )
    is_plain_bpe = isinstance(model, BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    has_full_alphabet = all(
        tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
    )
    if (
        is_byte_level
        and preserves_bytes
        and is_plain_bpe
        and has_full_alphabet
        and not any(" " in str(token) for token in added_tokens)
    ):
        # Visible ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
        mask[0x21:0x7F] = mask[0xC3:0xE1] = mask[0xE4:] = True
        mask[[token.content.encode()[0] for token in added_tokens]] = False
    return mask
