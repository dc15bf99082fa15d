import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from lienbook.llm.bloom import LogFrequencyFilter, build_shard
from lienbook.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import documents, generate_text, words
from tests.support import assert_frames_equal

END_TOKEN = None


def generate_sentences(count, seed):
    """Generate sentences from a Markov chain in which each word has three possible successors."""
    vocabulary = generate_text(random.Random(0), 60).split()
    rng = random.Random(seed)
    for _ in range(count):
        word_ids = [rng.randrange(60)]
        while len(word_ids) < 30:
            word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 60)
        yield " ".join(vocabulary[word_id] for word_id in word_ids)


TRAINING_TEXTS = [
    *generate_sentences(400, 1),
    None,
    "",
    "Ärger ärger ONE one\x0bone\xa0two",
    "la " * 20_000,
]
[FLUENT] = generate_sentences(1, 2)
SCORING_TEXTS = [
    FLUENT,
    " ".join(sorted(FLUENT.split())),
    None,
    "",
    "never seen",
    "never seen",
    *TRAINING_TEXTS[-2:],
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, enumerate(TRAINING_TEXTS)))


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.6, len(keys))
    cells = build_shard(keys, counts)
    bloom = LogFrequencyFilter(cells, np.array([0, len(cells)]))
    ratios = bloom.counts(keys) / counts
    assert (
        ratios.min() > 0.81
        and (ratios > 1.23).mean() < 0.01
        and (bloom.counts(absent_keys) > 0).mean() < 0.01
    )


def test_scores_agree_with_exact_ngram_counts(spark, model):
    counts = Counter()
    for text in TRAINING_TEXTS:
        tokens = [END_TOKEN, *words(text), END_TOKEN]
        counts.update(
            tuple(tokens[end - n : end])
            for end in range(2, len(tokens) + 1)
            for n in (1, 2, 3)
            if n <= end
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    assert (model.store.tokens, model.store.vocabulary_size) == (
        sum(unigram_counts),
        len(unigram_counts),
    )

    for row, text in zip(
        score_texts(documents(spark, enumerate(SCORING_TEXTS)), model).collect(),
        SCORING_TEXTS,
        strict=True,
    ):
        tokens, base_score, score = [END_TOKEN, *words(text), END_TOKEN], 0.0, 0.0
        for i in range(1, len(tokens)):
            probability = (counts[(tokens[i],)] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(probability)
            for length in range(1, min(i, 2) + 1):
                context_count = counts[tuple(tokens[i - length : i])]
                ngram_count = counts[tuple(tokens[i - length : i + 1])]
                if context_count >= 2:
                    weight = model.trust[
                        length - 1, int(2 * math.log2(quantised(context_count) + 1))
                    ]
                    probability += weight * (
                        quantised(ngram_count)
                        * (ngram_count >= 2)
                        / quantised(context_count)
                        - probability
                    )
            score += math.log10(probability)
        assert (row.n_tokens, row.n_known) == (
            len(tokens) - 1,
            sum(counts[(token,)] > 0 for token in tokens[1:]),
        )
        assert (row.base_score, row.score) == (
            pytest.approx(base_score),
            pytest.approx(score, rel=0.05),
        )


def quantised(count):
    lower_bounds = sorted({math.ceil(1.5**level) for level in range(40)})
    return count and next(
        math.sqrt(low * (high - 1))
        for low, high in zip(lower_bounds, lower_bounds[1:])
        if count < high
    )


def test_word_order_affects_perplexity_on_held_out_text(spark, model):
    fluent, reordered = score_texts(
        documents(spark, [(None, SCORING_TEXTS[0]), (None, SCORING_TEXTS[1])]), model
    ).collect()
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert fluent.perplexity < 5 and reordered.perplexity > 60


def test_scores_match_when_filter_exceeds_broadcast_limit(spark, model):
    non_broadcast_model = train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), max_broadcast_bytes=0
    )
    assert non_broadcast_model.store.copy is None and model.store.copy is not None
    docs_df = documents(spark, enumerate(SCORING_TEXTS))
    assert_frames_equal(
        score_texts(docs_df, non_broadcast_model), score_texts(docs_df, model)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_handles_empty_inputs(spark, max_broadcast_bytes):
    empty_model = train_language_model(
        documents(spark, []), max_broadcast_bytes=max_broadcast_bytes
    )
    [row] = score_texts(documents(spark, [(1, "two words")]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert score_texts(documents(spark, []), empty_model).count() == 0


def test_scores_match_when_filter_is_broadcast_in_multiple_parts(
    spark, model, monkeypatch
):
    monkeypatch.setattr("lienbook.llm.ngram_store._BROADCAST_PART_BYTES", 1)
    multipart_model = train_language_model(documents(spark, enumerate(TRAINING_TEXTS)))
    assert len(multipart_model.store.copy) > len(model.store.copy)
    docs_df = documents(spark, enumerate(SCORING_TEXTS))
    assert_frames_equal(
        score_texts(docs_df, multipart_model), score_texts(docs_df, model)
    )


def test_batched_processing_matches_single_pass_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    local_dirs = [
        local_dir.getPath()
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr("lienbook.llm.ngram_store._NGRAMS_PER_SHARD", 1000)
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    single_pass_scores = score_texts(docs_df, train_language_model(docs_df)).toArrow()
    monkeypatch.setattr("lienbook.llm.ngram_store._TEXT_BYTES_AT_ONCE", 0)
    batched_model = train_language_model(docs_df, max_broadcast_bytes=0)
    files_before = list_shuffle_files()
    scores_df = score_texts(docs_df, batched_model)
    assert_frames_equal(scores_df, single_pass_scores)
    # Spark removes shuffle files asynchronously. Only those from summing the text sizes may remain.
    time.sleep(2)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before) < 4096
    )
