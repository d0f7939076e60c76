"""A log-frequency Bloom filter (Talbot and Osborne, 2007), range-sharded on 64-bit keys.

Each count is quantized to its bit length, called its level. A key is inserted once for each level up to
its own, and looked up by probing successive levels until a probe fails. Levels are overestimated about
1% of the time but never underestimated. Each probe tests a few bits of a single 64-bit cell.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockwright.llm.arrays import extend_ngram_hashes

_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_TOP_LEVEL = 63


class CountFilter(NamedTuple):
    """A contiguous range of shards starting at `first`, out of `shards` in total.

    The i-th shard in the range is stored in `cells[bounds[i]:bounds[i + 1]]`.
    """

    shards: int
    first: int
    bounds: np.ndarray
    cells: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if the key is not found."""
        shard = assign_shards(keys, self.shards) - self.first
        start = self.bounds[shard]
        size = self.bounds[shard + 1] - self.bounds[shard]
        key_levels = np.zeros(len(keys), np.uint8)
        active_idx = np.flatnonzero(size)
        for level in range(1, _TOP_LEVEL + 1):
            if not len(active_idx):
                break
            cell_idx, masks = _compute_probe_bits(
                keys[active_idx], level, size[active_idx]
            )
            active_idx = active_idx[
                self.cells[start[active_idx] + cell_idx] & masks == masks
            ]
            key_levels[active_idx] = level
        return key_levels


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard index of each key. The mapping preserves key order."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Map each level to the midpoint of its count range: 0, 1, 2.5, 5.5, 11.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int32)) - 0.5, 0.0)


def build_filter_cells(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's cell array from distinct `keys`, sized in proportion to the number of entries."""
    levels = quantize_counts(counts)
    cells = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_compute_probe_bits(keys, level, len(cells)))
    return cells


def _compute_probe_bits(
    keys: np.ndarray, level: int, num_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index (below `num_cells`) and bitmask for each key at `level`."""
    hashes = extend_ngram_hashes(keys, np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> (6 * i) & 63)
    return (hashes >> 32).astype(np.int64) * num_cells >> 32, masks
