"""Approximate substring matching using the CGK embedding and bit-sampling LSH.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a string. Each step emits the current
byte and advances if the random bit for that step and byte is set. Two walks misaligned by an edit tend to realign, so
a small edit distance maps to a small Hamming distance. Sampled positions of an embedding form a hash key, and any
window and passage that share a key are verified with an exact edit distance computation.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lienbook.llm.arrays import sliding_uint64_view, ranges, run_starts, mix64

SPACE = ord(" ")

# Each passage uses the largest window size that fits within it, which covers at least three quarters of the passage.
WINDOW_SIZES = np.round(12 * (4 / 3) ** np.arange(14)).astype(int)
MAX_PASSAGE_BYTES = 512

# A walk averages two steps per byte, so using fewer keeps it inside its window.
_STEPS_PER_BYTE = 1.8
_SAMPLES_PER_WALK = 16
_POSITIONS_PER_SAMPLE = 8
_MAX_WALKS = 64
_WINDOWS_PER_BATCH = 1024
_CALIBRATION_TRIALS = 1000
_GRAM_BYTES = 10


class Match(NamedTuple):
    """A passage match, with its edit distance and byte offsets in the concatenated texts."""

    row: int
    passage: int
    distance: int
    start: int
    end: int


class PassageIndex(NamedTuple):
    """An LSH index over a bounded list of passages, with the random bits and sample positions used to hash them.

    ``grams`` is a hash table of the passages' 10-byte n-grams, with one bit per window size. ``recall`` is the
    measured fraction of passages retrieved after applying the maximum number of random edits ``edit_rate`` allows.
    """

    passages: Sequence[bytes]
    edit_rate: float
    coins: np.ndarray
    samples: np.ndarray
    grams: np.ndarray
    keys: np.ndarray
    key_slots: np.ndarray
    owners: np.ndarray
    recall: float

    @staticmethod
    def build(
        passages: Sequence[bytes], edit_rate: float, target_recall: float, seed: int = 0
    ) -> "PassageIndex":
        """Index passages of 12 to 512 bytes, calibrating the number of walks to ``target_recall`` on edited copies."""
        rng = np.random.default_rng(seed)
        steps = (WINDOW_SIZES * _STEPS_PER_BYTE).astype(int)
        coins = rng.integers(0, 2, (steps[-1], _MAX_WALKS, 256), np.uint8)
        samples = rng.integers(
            0,
            steps[:, None, None],
            (len(steps), _SAMPLES_PER_WALK, _POSITIONS_PER_SAMPLE),
        )
        size_classes = (
            np.searchsorted(WINDOW_SIZES, list(map(len, passages)), "right") - 1
        )

        ngrams = np.zeros(1 << (16 * sum(map(len, passages))).bit_length(), np.uint16)
        for passage, size_class in zip(passages, size_classes, strict=True):
            ngrams[
                _ngram_hash_slots(np.frombuffer(passage, np.uint8), len(ngrams))
            ] |= np.uint16(1 << size_class)

        trial_ids = rng.integers(0, len(passages), _CALIBRATION_TRIALS)
        edited = [
            _apply_random_edits(passages[i], int(edit_rate * len(passages[i])), rng)
            for i in trial_ids
        ]
        original_keys = _passage_keys(
            [passages[i] for i in trial_ids], size_classes[trial_ids], coins, samples
        )
        collides = (
            original_keys
            == _passage_keys(edited, size_classes[trial_ids], coins, samples)
        ).any(axis=0)
        collides &= (
            _prefilter_windows(*_concat_passages(edited), ngrams, edit_rate)
            >> size_classes[trial_ids]
            & 1
            > 0
        )
        recalls = np.logical_or.accumulate(collides).mean(axis=1)
        num_walks = min(int(np.searchsorted(recalls, target_recall)) + 1, _MAX_WALKS)

        coins = coins[:, :num_walks].copy()
        keys = _passage_keys(passages, size_classes, coins, samples).ravel()
        key_slots = np.zeros(1 << (16 * len(keys)).bit_length(), bool)
        key_slots[keys & np.uint64(len(key_slots) - 1)] = True
        order = np.argsort(keys)
        passage_ids = (order % len(passages)).astype(np.int32)
        recall = float(recalls[num_walks - 1])
        return PassageIndex(
            passages,
            edit_rate,
            coins,
            samples,
            ngrams,
            keys[order],
            key_slots,
            passage_ids,
            recall,
        )

    def search(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[Match]:
        """Yield the best match for each passage in each row. Row ``i`` is ``text[bounds[i] : bounds[i + 1]]``."""
        starts, passage_ids = self._candidates(text, bounds)
        midpoints = starts + np.array(
            [len(self.passages[passage_id]) // 2 for passage_id in passage_ids],
            np.int64,
        )
        rows = (
            np.searchsorted(bounds, np.minimum(midpoints, len(text) - 1), "right") - 1
        )
        order = np.lexsort((starts, passage_ids, rows))
        for group in np.split(order, run_starts(rows[order], passage_ids[order]))[1:]:
            row, passage_id = int(rows[group[0]]), int(passage_ids[group[0]])
            row_text = text[bounds[row] : bounds[row + 1]].tobytes()
            offset = int(bounds[row])
            if match := _verify_candidates(
                self.passages[passage_id],
                row_text,
                starts[group] - offset,
                self.edit_rate,
            ):
                yield Match(
                    row, passage_id, match[0], offset + match[1], offset + match[2]
                )

    def _candidates(
        self, text: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window start, passage id) pairs that share an LSH key."""
        # Start a window at every word, and at every character in scripts written without spaces.
        is_start = text >= 0xE0
        is_start[1:] |= text[:-1] == SPACE
        is_start[bounds[bounds < len(text)]] = True
        starts = np.flatnonzero(is_start)
        size_masks = _prefilter_windows(text, starts, self.grams, self.edit_rate)
        # Sort by window size bitmask so that walks of equal length are batched together.
        selected = np.flatnonzero(size_masks)
        selected = selected[np.argsort(size_masks[selected], kind="stable")]

        padded = np.pad(text, (0, len(self.coins)))
        pairs = [np.empty(0, np.int64)]
        for batch in np.split(selected, range(0, len(selected), _WINDOWS_PER_BATCH))[
            1:
        ]:
            size_classes = [
                i
                for i in range(len(WINDOW_SIZES))
                if (size_masks[batch] >> i & 1).any()
            ]
            embedded = embed(
                padded,
                starts[batch],
                self.coins[: self.samples[size_classes].max() + 1],
            )
            for size_class in size_classes:
                windows = np.flatnonzero(size_masks[batch] >> size_class & 1)
                keys = _sample_window_keys(
                    embedded, windows, self.samples, size_class
                ).ravel()
                slot_hits = np.flatnonzero(
                    self.key_slots[
                        (keys & np.uint64(len(self.key_slots) - 1)).view(np.int64)
                    ]
                )
                lo, hi = (
                    np.searchsorted(self.keys, keys[slot_hits], side)
                    for side in ("left", "right")
                )
                hit_starts = np.repeat(
                    starts[batch[windows[slot_hits % len(windows)]]], hi - lo
                )
                pairs.append(
                    np.unique(
                        hit_starts * len(self.passages)
                        + self.owners[ranges(lo, hi - lo)]
                    )
                )
        return np.divmod(np.concatenate(pairs), len(self.passages))


def embed(text: np.ndarray, starts: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Compute CGK embeddings indexed by (step, walk, start). ``coins`` holds a random bit per (step, walk, byte)."""
    num_steps, num_walks, _ = coins.shape
    positions = np.tile(starts, (num_walks, 1))
    walk_offsets = 256 * np.arange(num_walks)[:, None]
    embedded = np.empty((num_steps, num_walks, len(starts)), np.uint8)
    for step_bytes, step_coins in zip(embedded, coins, strict=True):
        text.take(positions, out=step_bytes, mode="clip")
        positions += step_coins.take(walk_offsets + step_bytes, mode="clip")
    return embedded


def find_best_match_end(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring that best matches ``pattern`` (Myers, 1999)."""
    match_masks = [0] * 256
    for pos, byte in enumerate(pattern):
        match_masks[byte] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, byte in enumerate(text, start=1):
        match_mask = match_masks[byte]
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = diag_zero & (h_pos << 1) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _verify_candidates(
    passage: bytes, text: bytes, starts: np.ndarray, edit_rate: float
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best match near the sorted ``starts``, or None if above ``edit_rate``."""
    if (start := text.find(passage)) >= 0:
        return 0, start, start + len(passage)
    max_edits = int(edit_rate * len(passage))
    margin = max_edits + len(passage) // 2
    matches = []
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > len(passage)) + 1):
        lo = max(int(cluster[0]) - margin, 0)
        distance, relative_end = find_best_match_end(
            passage, text[lo : cluster[-1] + len(passage) + margin]
        )
        matches.append((distance, lo + relative_end))
    distance, end = min(matches)
    if distance > max_edits:
        return None
    reversed_text = text[max(end - len(passage) - distance, 0) : end][::-1]
    return distance, end - find_best_match_end(passage[::-1], reversed_text)[1], end


def _ngram_hash_slots(text: np.ndarray, table_size: int) -> np.ndarray:
    """Return the hash table slot of the 10-byte n-gram at each offset."""
    if len(text) < _GRAM_BYTES:
        return np.empty(0, np.int64)
    uint64_view = sliding_uint64_view(text)
    hashes = uint64_view[: 8 - _GRAM_BYTES] * np.uint64(0x9E3779B97F4A7C15)
    hashes += uint64_view[_GRAM_BYTES - 8 :] * np.uint64(0xBF58476D1CE4E5B9)
    hashes >>= np.uint64(65 - table_size.bit_length())
    return hashes.view(np.int64)


def _prefilter_windows(
    text: np.ndarray, starts: np.ndarray, ngrams: np.ndarray, edit_rate: float
) -> np.ndarray:
    """Return, for each start, a bitmask of the window sizes that have enough n-gram overlap with the passages.

    Embedding is expensive, and most windows share almost no 10-byte n-grams with any passage. A window must contain a
    third of the n-grams expected to survive the maximum number of edits. The few false negatives this causes are
    included in the measured recall.
    """
    ngram_masks = ngrams.take(_ngram_hash_slots(text, len(ngrams)), mode="clip")
    positions = np.flatnonzero(ngram_masks != 0)
    ngram_masks = ngram_masks[positions]
    size_masks = np.zeros(len(starts), np.uint16)
    combined_mask = np.bitwise_or.reduce(ngram_masks)
    for size_class, size in enumerate(WINDOW_SIZES):
        if not combined_mask >> size_class & 1:
            continue
        max_span = size - _GRAM_BYTES
        bit = np.uint16(1 << size_class)
        min_hits = max(int((max_span + 1) * (1 - edit_rate) ** _GRAM_BYTES / 3), 1)
        hits = positions[ngram_masks & bit > 0]
        last_hits = hits[min_hits - 1 :]
        dense = np.flatnonzero(last_hits - hits[: len(last_hits)] <= max_span)
        lo = np.searchsorted(starts, last_hits[dense] - max_span)
        hi = np.searchsorted(starts, hits[dense], "right")
        lo[1:] = np.maximum(lo[1:], hi[:-1])
        size_masks[ranges(lo, hi - lo)] |= bit
    return size_masks


def _sample_window_keys(
    embedded: np.ndarray, windows: np.ndarray, samples: np.ndarray, size_class: int
) -> np.ndarray:
    """Compute LSH keys for the selected embedded windows, indexed by (sample, walk, window)."""
    sampled = (
        np.moveaxis(embedded[samples[size_class]].take(windows, axis=-1), 1, -1)
        .copy()
        .view(np.uint64)[..., 0]
    )
    table_offsets = (size_class * _SAMPLES_PER_WALK + np.arange(_SAMPLES_PER_WALK))[
        :, None
    ] * _MAX_WALKS
    return mix64(
        sampled ^ mix64(table_offsets + np.arange(embedded.shape[1]))[..., None]
    )


def _concat_passages(passages: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated passages and their offsets, padded so that no window or walk spans two passages."""
    padded = [passage.ljust(3 * len(passage), b"\0") for passage in passages]
    return (
        np.frombuffer(b"".join(padded), np.uint8),
        np.cumsum([0, *map(len, padded)])[:-1],
    )


def _passage_keys(
    passages: Sequence[bytes],
    size_classes: np.ndarray,
    coins: np.ndarray,
    samples: np.ndarray,
) -> np.ndarray:
    """Compute LSH keys for the passages, indexed by (sample, walk, passage)."""
    text, starts = _concat_passages(passages)
    keys = np.empty((_SAMPLES_PER_WALK, coins.shape[1], len(passages)), np.uint64)
    for size_class in np.unique(size_classes):
        passage_ids = np.flatnonzero(size_classes == size_class)
        for batch in np.split(
            passage_ids, range(0, len(passage_ids), _WINDOWS_PER_BATCH)
        )[1:]:
            embedded = embed(
                text, starts[batch], coins[: samples[size_class].max() + 1]
            )
            keys[..., batch] = _sample_window_keys(
                embedded, np.arange(len(batch)), samples, size_class
            )
    return keys


def _apply_random_edits(
    passage: bytes, num_edits: int, rng: np.random.Generator
) -> bytes:
    """Return a copy of the passage with ``num_edits`` random insertions, deletions or substitutions."""
    edited = bytearray(passage)
    for op_draw, target_draw, source_draw in rng.random((num_edits, 3)).tolist():
        target = int(target_draw * len(edited))
        source = int(source_draw * len(passage))
        edited[target : target + (op_draw > 1 / 3)] = passage[
            source : source + (op_draw < 2 / 3)
        ]
    return bytes(edited)
