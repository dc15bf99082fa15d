"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes successive levels until the first miss. False positives can overestimate a count, with a probability
that decays exponentially in the number of extra levels, but the stored level is never underestimated.
"""

from typing import NamedTuple

import numpy as np

from lienbook.llm.arrays import mix64

# Blocked layout: an entry's five bits share one 64-bit cell and a key's levels use adjacent cells, so all probes for a
# key touch about one cache line. The false positive rate is about 0.7% per probe.
BITS_PER_ENTRY = 16
_BIT_POSITIONS = mix64(np.arange(5 * 2**14)).reshape(5, -1) & np.uint64(63)
_BIT_MASKS = np.bitwise_or.reduce(np.uint64(1) << _BIT_POSITIONS)

# Lookup batch size, small enough that the probed cells stay in the CPU cache between levels.
_KEYS_IN_CACHE = 8192

# Minimum count per level: 1, 2, 3, 4, 6, 8, 12 and so on. A level dequantises to the geometric mean of its bounds.
_LEVEL_FLOORS = np.unique(np.ceil(1.5 ** np.arange(100)))
_LEVEL_COUNTS = np.concatenate(
    [[0.0], np.sqrt(_LEVEL_FLOORS[:-1] * (_LEVEL_FLOORS[1:] - 1))]
)
_LEVEL_MULTIPLIERS = mix64(np.arange(len(_LEVEL_FLOORS) - 1)) | np.uint64(1)


def get_shard_ids(keys: np.ndarray, num_shards: int | np.ndarray) -> np.ndarray:
    """Return each key's shard id by splitting the 64-bit key space into ``num_shards`` equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Convert quantisation levels to approximate counts."""
    return _LEVEL_COUNTS[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's cell array, sized for the given keys and counts. Counts must be positive."""
    levels = np.searchsorted(_LEVEL_FLOORS, counts, "right")
    cells = np.zeros(
        int(levels.sum()) * BITS_PER_ENTRY // 64 + len(_LEVEL_FLOORS), np.uint64
    )
    base_idx = _base_cell_index(keys, len(cells))
    for level in range(levels.max(initial=0)):
        keys, base_idx, levels = (
            column[levels > level] for column in (keys, base_idx, levels)
        )
        np.bitwise_or.at(cells, base_idx + level, _bits(keys, level))
    return cells


class LogFrequencyFilter(NamedTuple):
    """Concatenated filter shards. Shard ``i`` is ``cells[offsets[i] : offsets[i + 1]]`` and may be empty."""

    cells: np.ndarray
    offsets: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's approximate count, or 0 if it is not found. Lookups are fastest with sorted keys."""
        return dequantize_levels(self.levels(keys))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level as one byte. Use :func:`dequantize_levels` to convert levels to counts."""
        batches = np.split(keys, range(_KEYS_IN_CACHE, len(keys), _KEYS_IN_CACHE))
        return np.concatenate([self._levels(batch) for batch in batches])

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, len(self.offsets) - 1)
        levels = np.zeros(len(keys), np.uint8)
        shard_sizes = np.diff(self.offsets)[shard_ids]
        active_idx = np.flatnonzero(shard_sizes)
        keys = keys[active_idx]
        base_idx = self.offsets[shard_ids[active_idx]] + _base_cell_index(
            keys, shard_sizes[active_idx]
        )
        for level in range(len(_LEVEL_MULTIPLIERS)):
            if not len(active_idx):
                break
            masks = _bits(keys, level)
            hits = np.flatnonzero(self.cells[level:][base_idx] & masks == masks)
            active_idx = active_idx[hits]
            keys = keys[hits]
            base_idx = base_idx[hits]
            levels[active_idx] = level + 1
        return levels


def _base_cell_index(keys: np.ndarray, shard_sizes: int | np.ndarray) -> np.ndarray:
    """Return the cell index of each key's lowest level, leaving room in the shard for all higher levels."""
    return get_shard_ids(mix64(keys), shard_sizes - len(_LEVEL_MULTIPLIERS))


def _bits(keys: np.ndarray, level: int) -> np.ndarray:
    return _BIT_MASKS[
        (keys * _LEVEL_MULTIPLIERS[level] >> np.uint64(64 - 14)).view(np.int64)
    ]
