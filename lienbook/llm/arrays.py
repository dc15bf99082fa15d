"""Vectorised helpers for Spark tasks: text chunking, word and n-gram hashing, and array compression for shuffles."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 2 * 2**20

# Session config that limits each Arrow batch to a few chunks. A batch is held in memory twice: off-heap in
# the JVM and in the Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}

_ROW_OVERHEAD_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length use vectorised hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 48
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, length)`` row slices of about ``max_bytes``. An oversized text gets its own slice, unsplit."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield start, stop - start
        start = stop


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound a task's memory usage."""
    for batch in batches:
        for offset, length in chunk_bounds(batch["text"], max_bytes):
            yield batch.slice(offset, length)


class HashedWords(NamedTuple):
    """Word hashes in text order, with the row index of each word and the word count of each row."""

    hashes: np.ndarray
    rows: np.ndarray
    per_row: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` boundary offsets. Nulls are treated as empty."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view in which element ``i`` is ``data[i : i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word to 64 bits. A null text has no words."""
    data, bounds = text_bytes(pc.ascii_lower(texts))
    # Pad with a space before each text and eight after the last, to delimit every word and keep 8-byte reads in bounds.
    data = np.insert(data, np.append(bounds, [len(data)] * 7), ord(" "))
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    word_bounds = np.flatnonzero(is_space[:-1] != is_space[1:]) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]

    uint64_view = sliding_uint64_view(data)
    hashes = mix64(lengths)
    pending = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = extend_hashes(hashes[pending], block)
        pending = pending[remaining_bytes > 8]
    for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )

    word_counts = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
    return HashedWords(
        hashes, np.repeat(np.arange(len(texts)), word_counts), word_counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix in which every input bit affects every output bit."""
    mixed = values.view(np.uint64) + _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    return mix64(prefix_hashes * _ODD_MULTIPLIER + words)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each key and return the indices of the matches in ``keys`` and in ``sorted_values``."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    match_indices = np.flatnonzero(sorted_values[positions] == keys)
    return match_indices, positions[match_indices]


def compress_array(values: np.ndarray) -> bytes:
    """Split 64-bit values into byte planes and compress with Zstandard. Small or sorted values compress very well."""
    return zstandard.compress(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_arrays(
    blobs: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Decompress blobs from :func:`compress_array` and concatenate their values in order."""
    codec = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(codec.decompress(blob), np.uint8).reshape(8, -1)
        for blob in blobs.to_pylist()
    ]
    return np.hstack([np.empty((8, 0), np.uint8), *planes]).T.copy().view(dtype).ravel()


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket with each 64-bit column compressed into a blob, to avoid shuffling many tiny rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = run_starts(buckets[order])
    blobs = {
        name: pa.array(
            [compress_array(values) for values in np.split(column[order], starts)[1:]],
            pa.binary(),
        )
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]].astype(np.int64), **blobs})
