"""An interpolated n-gram language model whose counts are read from a log-frequency Bloom filter.

A token's probability interpolates its relative frequency given the longest history with the next lower-order
probability, down to unigrams with add-0.1 smoothing. Interpolation weights depend on the history's length and count,
and are fitted on the whole training corpus using leave-one-out counts.

Tokens are the words of a text, with ASCII letters lowercased, plus an end token. They are compared by 63-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lienbook.llm.ngram_store import CountLookup, NGrams, NGramStore, count_ngrams

SMOOTHING_COUNT = 0.1

# History counts are binned in log2 steps of 0.5, and probability ratios in log2 steps of 0.25.
_COUNT_BANDS = 128
_RATIOS = np.concatenate([[0.0], 2 ** np.arange(-12, 40, 0.25)])
_RATIO_BOUNDS = (_RATIOS[:-1] + _RATIOS[1:]) / 2
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts and interpolation weights. ``trust[n - 1, band]`` weights ``n``-token histories in a count band."""

    store: NGramStore
    min_count: int
    trust: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    min_count: int = 2,
    max_broadcast_bytes: int = 256 * 2**20
) -> LanguageModel:
    """Train on each row's full ``text``. Null is treated as empty, duplicates count again, and input may be empty.

    All n-grams are counted. Those of two or more tokens are added to the filter if they occur at least ``min_count``
    times; the default prevents a training text from scoring well through memorisation. A filter larger than
    ``max_broadcast_bytes`` is probed through a shuffle instead of being broadcast, with the same results.
    """
    if order < 1 or not 1 <= min_count <= 3:
        raise ValueError("the order must be positive, and min_count 1, 2 or 3")
    store = count_ngrams(docs, order, min_count, max_broadcast_bytes)
    total = _smoothed_total(store)
    shape = (order - 1, _COUNT_BANDS, len(_RATIOS))

    def build_histogram(
        _: pa.RecordBatch, ngrams: NGrams, lookup: CountLookup
    ) -> pa.RecordBatch:
        """Count tokens by history count band and by likelihood ratio relative to the next lower order."""
        unigram_counts = _lookup_distinct_keys(lookup.quantised, ngrams.keys[0])
        histogram = np.zeros(shape, np.int64)
        probability = (unigram_counts - 1 + SMOOTHING_COUNT) / total
        for cells, (counts, history_counts) in zip(
            histogram,
            _higher_order_counts(ngrams, lookup, unigram_counts, min_count),
            strict=True,
        ):
            history_counts = np.where(history_counts > min_count, history_counts - 1, 0)
            frequency = np.where(counts > min_count, counts - 1, 0) / np.maximum(
                history_counts, 1
            )
            ratio_bins = np.searchsorted(_RATIO_BOUNDS, frequency / probability)
            cells.flat = np.bincount(
                _count_to_band(history_counts) * len(_RATIOS) + ratio_bins,
                minlength=cells.size,
            )
            # This order's weight is not fitted yet, so use equal weights as the baseline for the next order.
            probability = np.where(
                history_counts > 0, (probability + frequency) / 2, probability
            )
        return pa.record_batch(
            {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}
        )

    chunk_histograms = store.map_chunks(
        docs.select("text"), build_histogram, "cell long, tokens long"
    )
    cell_totals = (
        chunk_histograms.groupBy("cell").agg(F.sum("tokens").alias("tokens")).toArrow()
    )
    histogram = np.zeros(shape)
    histogram.reshape(-1)[cell_totals["cell"].to_numpy()] = cell_totals[
        "tokens"
    ].to_numpy()
    return LanguageModel(store, min_count, _fit_interpolation_weights(histogram))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under exact unigram counts
    with add-0.1 smoothing, a baseline that shows what context adds. ``n_known`` counts the tokens seen in training. A
    null or empty text consists of only the end token. Other columns are ignored.
    """
    total = _smoothed_total(model.store)
    interpolation_weights = model.trust
    min_count = model.min_count

    def score_chunk(
        chunk: pa.RecordBatch, ngrams: NGrams, lookup: CountLookup
    ) -> pa.RecordBatch:
        distinct_keys, inverse = np.unique(ngrams.keys[0], return_inverse=True)
        unigram_counts = lookup.quantised(distinct_keys)[inverse]
        exact_counts = lookup.exact(distinct_keys)[inverse]
        probability = np.minimum((unigram_counts + SMOOTHING_COUNT) / total, 1)
        for weights, (counts, history_counts) in zip(
            interpolation_weights,
            _higher_order_counts(ngrams, lookup, unigram_counts, min_count),
            strict=True,
        ):
            probability += weights[_count_to_band(history_counts)] * (
                counts / np.maximum(history_counts, 1) - probability
            )
        per_token = {
            "n_tokens": np.ones(len(unigram_counts), np.int64),
            "n_known": (exact_counts > 0).astype(np.int64),
            "base_score": np.log10((exact_counts + SMOOTHING_COUNT) / total),
            "score": np.log10(probability),
        }
        sums = {
            name: np.add.reduceat(values, ngrams.starts)
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": chunk["doc_id"], **sums})

    metrics_schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    scored = model.store.map_chunks(
        docs.select("doc_id", "text"),
        score_chunk,
        StructType([docs.schema["doc_id"], *metrics_schema]),
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _smoothed_total(store: NGramStore) -> float:
    """Return the total token count plus a pseudocount for each vocabulary entry and one for unknown tokens."""
    return store.tokens + SMOOTHING_COUNT * (store.vocabulary_size + 1)


def _count_to_band(counts: np.ndarray) -> np.ndarray:
    return (2 * np.log2(counts + 1)).astype(np.int64)


def _lookup_distinct_keys(
    lookup_fn: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    """Look up each distinct key once, in sorted order, and return the values aligned with ``keys``."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return lookup_fn(distinct_keys)[inverse]


def _higher_order_counts(
    ngrams: NGrams, lookup: CountLookup, counts: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and history counts at every token position, for each order above one.

    An n-gram's count cannot exceed that of its prefix or suffix. This bound avoids most Bloom filter probes and
    removes most false positives.
    """
    for history_length, keys in enumerate(ngrams.keys[1:], start=1):
        history_counts = np.roll(counts, 1)
        history_counts[
            (history_counts < min_count) | ~ngrams.within_text(history_length)
        ] = 0
        upper_bound = np.minimum(counts, history_counts)
        is_candidate = upper_bound >= min_count
        counts = np.zeros(len(keys))
        counts[is_candidate] = np.minimum(
            _lookup_distinct_keys(lookup.quantised, keys[is_candidate]),
            upper_bound[is_candidate],
        )
        counts[counts < min_count] = 0
        yield counts, history_counts


def _fit_interpolation_weights(histogram: np.ndarray) -> np.ndarray:
    """Fit each band's interpolation weight by expectation maximisation. Unseen histories get zero weight."""
    weights = np.full((*histogram.shape[:2], 1), 0.5)
    for _ in range(_EM_ITERATIONS):
        posterior = weights * _RATIOS / (weights * _RATIOS + 1 - weights)
        weights = ((histogram * posterior).sum(axis=2, keepdims=True) + 1) / (
            histogram.sum(axis=2, keepdims=True) + 2
        )
    weights[:, 0] = 0
    return weights[:, :, 0]
