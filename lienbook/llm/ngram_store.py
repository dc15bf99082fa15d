"""Corpus n-gram counts stored in a log-frequency Bloom filter, with broadcast and shuffle-based lookups.

The filter grows with the corpus. If its measured size is small enough, it is broadcast and texts are scored map-side.
Otherwise the shards remain in a table and the probes are shuffled to them. Both strategies return the same counts.

N-gram keys are several times larger than the compressed text. To avoid having all keys of a large corpus on disk at
once, they are counted in passes over key ranges and probed in waves over subsets of the texts.
"""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lienbook.llm import arrays
from lienbook.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    dequantize_levels,
    get_shard_ids,
)
from lienbook.llm.columns import bucket_count, get_shuffle_partitions
from lienbook.storage.scratch import materialize_parts_to_scratch, temporary_folder

_NGRAMS_PER_SHARD = 1_000_000
_BYTES_PER_WORD = 6
_BROADCAST_PART_BYTES = 16 * 2**20

# Maximum number of adjacent shards per shuffle bucket. Bucketing keys produces fewer, larger rows.
_SHARDS_PER_BUCKET = 4

# Above this text size, counting is split into passes and probing into waves.
_TEXT_BYTES_AT_ONCE = 32 * 2**20
_COUNTING_PASSES = 2
_PROBING_WAVES = 6

_LAST_KEY = np.uint64(2**64 - 1)

# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_IS_TOKEN = np.uint64(1)
_END_OF_TEXT_HASH = np.uint64(0x5BD1E9955BD1E995)


class NGrams(NamedTuple):
    """N-gram keys for a batch of texts. ``keys[n]`` holds the key of the (n + 1)-gram ending at each token.

    Each text is tokenized into its words followed by an end-of-text token. The first word of a text is always preceded
    by an end-of-text token, which therefore doubles as the start-of-text marker.
    """

    keys: list[np.ndarray]
    positions: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: pa.Array, order: int) -> "NGrams":
        """Extract all n-grams of length 1 to ``order`` from the texts."""
        words = arrays.hash_words(texts)
        lengths = words.per_row + 1
        tokens = np.insert(
            words.hashes | _IS_TOKEN, np.cumsum(words.per_row), _END_OF_TEXT_HASH
        )
        keys = [tokens]
        while len(keys) < order:
            keys.append(arrays.extend_hashes(np.roll(keys[-1], 1), tokens) & ~_IS_TOKEN)
        return NGrams(
            keys,
            arrays.ranges(np.zeros_like(lengths), lengths),
            np.cumsum(lengths) - lengths,
        )

    def within_text(self, context_len: int) -> np.ndarray:
        """Return a mask of tokens whose context of ``context_len`` tokens does not cross into the previous text."""
        return self.positions >= context_len - 1

    def occurrences(self) -> np.ndarray:
        """Return one key per n-gram occurrence, across all orders."""
        return np.concatenate(
            [
                keys[self.within_text(context_len)]
                for context_len, keys in enumerate(self.keys)
            ]
        )

    def distinct(self) -> np.ndarray:
        """Return the sorted distinct keys across all orders."""
        keys = np.sort(self.occurrences())
        return keys[arrays.run_starts(keys)]


class CountLookup(NamedTuple):
    """Vectorized lookups by key: quantized counts from the Bloom filter, and exact unigram counts."""

    quantised: Callable[[np.ndarray], np.ndarray]
    exact: Callable[[np.ndarray], np.ndarray]


class _Part(NamedTuple):
    """A subset of shards concatenated into one filter, with their sorted vocabulary. All other shards are empty."""

    cells: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(shards: list[Row] | list[dict], shard_count: int) -> "_Part":
        # Shards are range-partitioned by key, so concatenating them in order keeps the words sorted.
        shards, sizes = sorted(shards, key=lambda shard: shard["bucket"]), np.zeros(
            shard_count + 1, np.int64
        )
        for shard in shards:
            sizes[shard["bucket"] + 1] = shard["n_cells"]
        cells, words, counts = (
            np.concatenate([np.frombuffer(shard[name], np.uint64) for shard in shards])
            for name in ("cells", "words", "counts")
        )
        return _Part(
            cells,
            np.cumsum(sizes),
            words,
            counts.astype(np.min_scalar_type(counts.max(initial=0))),
        )


ChunkFunction = Callable[[pa.RecordBatch, NGrams, CountLookup], pa.RecordBatch]


@dataclass(frozen=True)
class NGramStore:
    """A ``shards`` table holding the filter cells and vocabulary, plus a broadcast ``copy`` if it is small enough."""

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    vocabulary_size: int
    copy: list[Broadcast] | None

    def map_chunks(
        self, docs: DataFrame, func: ChunkFunction, schema: StructType | str
    ) -> DataFrame:
        """Call ``func`` with each chunk of rows, the n-grams of its ``text`` column and their count lookup.

        Without a broadcast copy, this runs eagerly and materializes the results.
        """
        if self.copy is None:
            return _send_probes_to_shards(self, docs, func, schema)
        broadcasts = self.copy
        order = self.order
        shard_count = self.shard_count

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A reused worker may still hold memory from earlier tasks, including a previous filter.
            gc.collect()
            pa.default_memory_pool().release_unused()
            lookup = _combine_lookups(
                [_Part(*part.value) for part in broadcasts], shard_count
            )
            for chunk in arrays.text_chunks(batches, arrays.CHUNK_BYTES // 2):
                yield func(chunk, NGrams.of(chunk["text"], order), lookup)

        return docs.mapInArrow(map_partition, schema)


def count_ngrams(
    docs: DataFrame, order: int, min_count: int, max_broadcast_bytes: int
) -> NGramStore:
    """Count all n-grams, pre-aggregating within each chunk, and build the sharded filter."""
    spark = docs.sparkSession
    texts = docs.select("text")
    [text_bytes] = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    shard_count = bucket_count(
        spark, text_bytes * order // _BYTES_PER_WORD, _NGRAMS_PER_SHARD
    )
    min_keys = _bucket_min_keys(spark, shard_count)
    max_keys = np.append(min_keys[1:] - np.uint64(1), _LAST_KEY)

    def count_per_chunk(
        buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            keys = NGrams.of(chunk["text"], order).occurrences()
            in_pass = (keys >= min_keys[buckets[0]]) & (keys <= max_keys[buckets[-1]])
            keys, counts = np.unique(keys.compress(in_pass), return_counts=True)
            repeated_idx = np.flatnonzero(counts > 1)
            bounds = _bucket_bounds(keys, min_keys)
            repeat_bounds = _bucket_bounds(keys[repeated_idx], min_keys)
            columns = {
                "bucket": np.arange(len(min_keys)),
                "keys": _encode_blobs(keys, bounds),
                "repeated": _encode_blobs(keys[repeated_idx], repeat_bounds),
                "repeats": _encode_blobs(
                    (counts[repeated_idx] - 1).astype(np.uint32), repeat_bounds
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(bounds) > 0)

    def build_bucket_shards(chunk_counts: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _decode_blobs(chunk_counts["keys"], np.uint64), return_counts=True
        )
        repeated_idx = np.searchsorted(
            keys, _decode_blobs(chunk_counts["repeated"], np.uint64)
        )
        np.add.at(
            counts,
            repeated_idx,
            _decode_blobs(chunk_counts["repeats"], np.uint32).astype(np.int64),
        )
        shard_ids = get_shard_ids(keys, shard_count)
        starts = arrays.run_starts(shard_ids)
        shards = zip(
            shard_ids[starts],
            np.split(keys, starts[1:]),
            np.split(counts, starts[1:]),
            strict=True,
        )
        return pa.Table.from_pylist(
            [_build_shard_row(*shard, min_count) for shard in shards]
        )

    def build_pass(buckets: np.ndarray) -> DataFrame:
        chunk_counts = texts.mapInArrow(
            partial(count_per_chunk, buckets),
            "bucket long, keys binary, repeated binary, repeats binary",
        )
        schema = "bucket long, n_cells long, n_words long, n_tokens long, cells binary, words binary, counts binary"
        return chunk_counts.groupBy("bucket").applyInArrow(build_bucket_shards, schema)

    n_passes = _COUNTING_PASSES if text_bytes > _TEXT_BYTES_AT_ONCE else 1
    shards = materialize_parts_to_scratch(
        list(map(build_pass, np.array_split(np.arange(len(min_keys)), n_passes))),
        "ngram-filter",
    )
    totals = shards.agg(
        *[F.zeroifnull(F.sum(name)) for name in ("n_cells", "n_words", "n_tokens")]
    )
    n_cells, n_words, n_tokens = totals.first()
    size_bytes = 8 * n_cells + 16 * (n_words + shard_count)
    broadcasts = (
        _broadcast_shards(shards, shard_count, size_bytes)
        if size_bytes <= max_broadcast_bytes
        else None
    )
    return NGramStore(shards, shard_count, order, n_tokens, n_words, broadcasts)


def _build_shard_row(
    shard_id: int, keys: np.ndarray, counts: np.ndarray, min_count: int
) -> dict:
    """Build a shard's table row from its sorted keys and their corpus-wide counts."""
    is_token = keys & _IS_TOKEN > 0
    should_store = is_token | (counts >= min_count)
    cells = build_shard(keys[should_store], counts[should_store])
    sizes = {
        "n_cells": len(cells),
        "n_words": int(is_token.sum()),
        "n_tokens": int(counts[is_token].sum()),
    }
    blobs = {
        "cells": cells.tobytes(),
        "words": keys[is_token].tobytes(),
        "counts": counts[is_token].tobytes(),
    }
    return {"bucket": int(shard_id), **sizes, **blobs}


def _shards_per_bucket(spark: SparkSession, shard_count: int) -> int:
    """Return the number of shards per bucket, aiming for at least two buckets per shuffle partition."""
    return min(
        max(shard_count // (2 * get_shuffle_partitions(spark)), 1), _SHARDS_PER_BUCKET
    )


def _bucket_min_keys(spark: SparkSession, shard_count: int) -> np.ndarray:
    """Return the minimum key of each bucket of shards."""
    first_shards = range(0, shard_count, _shards_per_bucket(spark, shard_count))
    return np.array(
        [-(-(shard << 32) // shard_count) << 32 for shard in first_shards], np.uint64
    )


def _bucket_bounds(sorted_keys: np.ndarray, min_keys: np.ndarray) -> np.ndarray:
    """Return each bucket's start offset in ``sorted_keys``, followed by the end offset of the last bucket."""
    return np.append(np.searchsorted(sorted_keys, min_keys), len(sorted_keys))


def _encode_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the values between each pair of consecutive bounds as one binary blob."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _decode_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _broadcast_shards(
    shards: DataFrame, shard_count: int, size_bytes: int
) -> list[Broadcast]:
    """Broadcast the shards in batches, so the driver never has to deserialize the whole filter at once."""
    sc = shards.sparkSession.sparkContext
    rows = shards.toLocalIterator()
    parts = []
    while batch := list(
        islice(rows, max(shard_count * _BROADCAST_PART_BYTES // size_bytes, 1))
    ):
        parts.append(sc.broadcast(tuple(_Part.of(batch, shard_count))))
    return parts


def _combine_lookups(parts: list[_Part], shard_count: int) -> CountLookup:
    """Build a lookup that routes each key to the part containing its shard."""
    shard_to_part = np.full(shard_count, len(parts), np.min_scalar_type(len(parts)))
    for part_id, part in enumerate(parts):
        shard_to_part[np.diff(part.offsets) > 0] = part_id

    def make_router(
        part_lookups: list[Callable[[np.ndarray], np.ndarray]],
    ) -> Callable[[np.ndarray], np.ndarray]:
        def lookup(keys: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(keys))
            part_ids = shard_to_part[get_shard_ids(keys, shard_count)]
            for part_id, part_lookup in enumerate(part_lookups):
                indices = np.flatnonzero(part_ids == part_id)
                counts[indices] = part_lookup(keys[indices])
            return counts

        return lookup

    quantised = [LogFrequencyFilter(part.cells, part.offsets).counts for part in parts]
    return CountLookup(
        make_router(quantised),
        make_router([_make_key_lookup(part.words, part.counts) for part in parts]),
    )


def _make_key_lookup(
    sorted_keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps keys to their values, defaulting to 0 for missing keys."""

    def lookup(keys: np.ndarray) -> np.ndarray:
        result, (found, indices) = np.zeros(len(keys)), arrays.find_sorted(
            sorted_keys, keys
        )
        result[found] = values[indices]
        return result

    return lookup


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk into one compressed row, to be staged until its probe results are available."""
    for chunk in arrays.text_chunks(batches):
        schema = chunk.schema.serialize().to_pybytes()
        rows = chunk.serialize().to_pybytes()
        yield pa.RecordBatch.from_pylist(
            [{"layout": schema, "rows": zstandard.compress(rows, 1), "size": len(rows)}]
        )


def _deserialize_chunk(serialized: dict) -> pa.RecordBatch:
    rows = pa.py_buffer(zstandard.decompress(serialized["rows"]))
    return pa.ipc.read_record_batch(
        rows, pa.ipc.read_schema(pa.py_buffer(serialized["layout"]))
    )


def _probe_bucket(requests: pa.Table, shards: pa.Table, shard_count: int) -> pa.Table:
    """Probe one bucket, returning each chunk's quantization levels and exact unigram counts in request order."""
    if not len(requests):
        return pa.table({})
    keys = _decode_blobs(requests["keys"], np.uint64)
    bounds = np.append(
        0, np.cumsum(pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize)
    )
    token_idx = np.flatnonzero(keys & _IS_TOKEN > 0)
    levels = np.zeros(len(keys), np.uint8)
    exact = np.zeros(len(token_idx))
    if len(shards):
        part = _Part.of(shards.to_pylist(), shard_count)
        levels = LogFrequencyFilter(part.cells, part.offsets).levels(keys)
        exact = _make_key_lookup(part.words, part.counts)(keys[token_idx])
    results = {
        "levels": _encode_blobs(levels, bounds),
        "exact": _encode_blobs(exact, np.searchsorted(token_idx, bounds)),
    }
    return pa.table(
        {"chunk": requests["chunk"], "address": requests["address"], **results}
    )


def _send_probes_to_shards(
    store: NGramStore, docs: DataFrame, func: ChunkFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` using shuffle-based lookups. Keys are deduplicated per chunk so frequent words cause no skew."""
    spark = docs.sparkSession
    order = store.order
    shard_count = store.shard_count
    min_keys = _bucket_min_keys(spark, shard_count)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized in (row for batch in batches for row in batch.to_pylist()):
            keys = NGrams.of(_deserialize_chunk(serialized)["text"], order).distinct()
            bounds = _bucket_bounds(keys, min_keys)
            chunk_ids = pa.repeat(serialized["chunk"], len(min_keys))
            requests = pa.record_batch(
                {
                    "address": np.arange(len(min_keys)),
                    "keys": _encode_blobs(keys, bounds),
                    "chunk": chunk_ids,
                }
            )
            yield requests.filter(np.diff(bounds) > 0)

    def resolve_requests(requests: pa.Table, shards: pa.Table) -> pa.Table:
        return _probe_bucket(requests, shards, shard_count)

    def process_chunk(serialized: pa.Table, results: pa.Table) -> pa.Table:
        chunk = _deserialize_chunk(serialized.to_pylist()[0])
        results = results.sort_by("address")
        ngrams = NGrams.of(chunk["text"], order)
        keys = ngrams.distinct()
        levels = _decode_blobs(results["levels"], np.uint8)
        present = np.flatnonzero(levels)
        quantised = _make_key_lookup(keys[present], dequantize_levels(levels[present]))
        exact = _make_key_lookup(
            keys.compress(keys & _IS_TOKEN > 0),
            _decode_blobs(results["exact"], np.float64),
        )
        return pa.table(func(chunk, ngrams, CountLookup(quantised, exact)))

    def probe_wave(chunks: DataFrame, n_salts: int) -> DataFrame:
        requests = chunks.mapInArrow(
            build_requests, "address long, keys binary, chunk long"
        )
        requests = requests.withColumn(
            "lane", F.pmod(F.hash("chunk"), F.lit(n_salts))
        ).groupBy("address", "lane")
        shards = store.shards.withColumn(
            "address", F.expr(f"bucket DIV {_shards_per_bucket(spark, shard_count)}")
        )
        shards = shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        results = requests.cogroup(shards.groupBy("address", "lane")).applyInArrow(
            resolve_requests, "chunk long, address long, levels binary, exact binary"
        )
        return (
            chunks.groupBy("chunk")
            .cogroup(results.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )

    serialized = docs.mapInArrow(
        _serialize_chunks, "layout binary, rows binary, size long"
    )
    serialized = serialized.withColumn("chunk", F.monotonically_increasing_id())
    serialized = serialized.withColumn(
        "wave", F.pmod(F.xxhash64("chunk"), F.lit(_PROBING_WAVES))
    )
    with temporary_folder(spark, "text-chunks") as folder:
        serialized.write.partitionBy("wave").parquet(
            f"{folder}/rows", compression="none"
        )
        chunks = spark.read.schema(serialized.schema).parquet(f"{folder}/rows")
        [size_bytes] = chunks.agg(F.zeroifnull(F.sum("size"))).first()
        waves = [chunks]
        if size_bytes > _TEXT_BYTES_AT_ONCE:
            waves = [
                chunks.where(F.col("wave") == wave) for wave in range(_PROBING_WAVES)
            ]
        # When scoring much more text than was counted, salt the cogroup key (``lane``) to limit the probes per group.
        n_salts = (
            size_bytes
            * order
            // (_BYTES_PER_WORD * _NGRAMS_PER_SHARD * shard_count * len(waves))
            + 1
        )
        return materialize_parts_to_scratch(
            [probe_wave(wave, n_salts) for wave in waves], "probed-chunks"
        )
