"""Array helpers for the work inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """The running words of several texts: word `i` is `distinct[codes[i]]` and stands in text `rows[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lower-case A-Z and split at ASCII white space. Costlier steps then need to see each distinct word only once."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    running = lists.flatten()
    coded = running.dictionary_encode()
    filled = pc.binary_length(running).to_numpy() > 0
    return EncodedWords(
        coded.dictionary,
        coded.indices.to_numpy()[filled],
        pc.list_parent_indices(lists).to_numpy()[filled],
    )


def to_python_list(values: pa.Array) -> list:
    """Strings or bytes as Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two consecutive `bounds`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    values: pa.Array | pa.ChunkedArray, kind: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `packed`: the content of all strings or bytes as one array of `kind`, and their bounds in it."""
    whole = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        whole.offset : whole.offset + len(whole) + 1
    ]
    return (
        np.frombuffer((data or b"")[bounds[0] : bounds[-1]], kind),
        (bounds - bounds[0]) // np.dtype(kind).itemsize,
    )


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * _HASH_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _HASH_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def extend_ngram_hashes(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of the n-grams `keys` with one more element appended to each."""
    return mix_hash64(keys * GOLDEN_RATIO_64 + following)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def compute_run_ids(*columns: np.ndarray) -> np.ndarray:
    """For each row the number, from 0, of its run of consecutive rows that are equal in all `columns`."""
    changes = np.zeros(len(columns[0]), bool)
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.cumsum(changes)


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `keys`, ascending, and the sum of the whole `amounts` of each."""
    distinct, places = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, places, amounts.astype(np.int64))
    return distinct, totals


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value that each of `wanted` has among the ascending `keys`, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)
