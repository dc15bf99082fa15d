"""Toxicity scoring with a weighted grammar of abusive clauses and an insult lexicon learned from labelled data."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lienbook.llm.abuse_grammar import (
    SEED_INSULTS,
    SEED_STRENGTH,
    STEM_MARK,
    ClauseScorer,
)
from lienbook.llm.arrays import chunk_bounds
from lienbook.storage.scratch import materialize_to_scratch

SEED_LEXICON = dict.fromkeys(SEED_INSULTS, SEED_STRENGTH)

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = range(4, 9)
_MIN_STRENGTH, _MAX_STRENGTH = 0.2, 0.95
# Calibration search grid: multipliers applied to all hazards, from 1 down to about 0.2.
_CALIBRATION_SCALES = [0.9**step for step in range(16)]

_CLAUSE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "score": pa.float64()}
)
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 50_000,
    max_entries: int = 20_000,
) -> dict[str, float]:
    """Learn a lexicon of words and stems that predict toxicity, each mapped to a strength between 0 and 1.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Up to ``max_labelled`` documents are sampled by ID hash,
    and the ``max_entries`` entries with the strongest evidence are returned. Null IDs, labels and texts are ignored,
    and a document with conflicting labels is treated as toxic. Returns :data:`SEED_LEXICON` unless both classes are
    present. Strengths are calibrated for :data:`TOXICITY_THRESHOLD`.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    sample = materialize_to_scratch(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled),
        "labelled-ids",
    )
    labelled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    n_bytes = F.octet_length("text")
    toxic_bytes, total_bytes = labelled_docs.agg(
        F.sum(F.when(F.col("toxic"), n_bytes)), F.sum(n_bytes)
    ).first()
    if not toxic_bytes or toxic_bytes == total_bytes:
        return dict(SEED_LEXICON)
    base_rate = toxic_bytes / total_bytes

    counts = _count_toxic_uses(labelled_docs.where("toxic")).join(
        _count_clean_uses(labelled_docs.where("NOT toxic")), "entry", "full"
    )
    is_seed = F.col("entry").isin(SEED_INSULTS)
    n_toxic = F.zeroifnull("toxic_uses")
    n_clean = F.zeroifnull("clean_uses")

    # Strength is an entry's normalised excess toxic rate, times the probability that the excess is not due to chance.
    # Vocabulary size, and hence the number of spurious associations, grows roughly as the square root of corpus size.
    toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 1.1)
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    prior_odds_against = F.when(is_seed, 1.0).otherwise(total_bytes**0.5)
    strength = (
        (toxic_rate - base_rate)
        / (1 - base_rate)
        / (1 + prior_odds_against * F.exp(-log_likelihood_ratio))
    )
    # Stems also match unseen words, so reject any stem with two or more uses in clean documents.
    is_eligible = (strength >= _MIN_STRENGTH) & (
        (n_clean < 2) | ~F.col("entry").endswith(STEM_MARK)
    )
    top_entries = (
        counts.where(is_seed | is_eligible)
        .orderBy(is_seed.desc(), log_likelihood_ratio.desc(), "entry")
        .limit(max_entries)
    )
    lexicon = SEED_LEXICON | dict(
        top_entries.select("entry", F.least(strength, F.lit(_MAX_STRENGTH))).collect()
    )
    return _calibrate_lexicon(
        {entry: value for entry, value in lexicon.items() if value > 0}, labelled_docs
    )


def toxicity(text: Column, lexicon: Mapping[str, float] = SEED_LEXICON) -> Column:
    """Return a struct of the text's overall ``score`` (0 to 1) and matched ``clauses``. Null and empty texts score 0.

    Each clause has ``start`` and ``end`` character offsets, a ``kind`` (insult or threat) and its own ``score``.
    """

    @F.arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
    def score_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(lexicon)
        for texts in batches:
            for offset, length in chunk_bounds(texts):
                lowercased = pc.utf8_lower(texts.slice(offset, length).fill_null(""))
                yield pa.array(
                    [scorer.score(doc_text) for doc_text in lowercased.to_pylist()],
                    _SCORE_RESULT_TYPE,
                )

    return score_clauses(text)


def drop_toxic(
    docs: DataFrame,
    lexicon: Mapping[str, float] = SEED_LEXICON,
    *,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns. Rows are scored independently."""
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < threshold)


def _calibrate_lexicon(
    lexicon: Mapping[str, float], labelled_docs: DataFrame
) -> dict[str, float]:
    """Scale all entries down uniformly, if needed, to minimise misclassifications at :data:`TOXICITY_THRESHOLD`."""
    score, is_toxic = F.col("score"), F.col("toxic")
    scored_docs = labelled_docs.select(
        "toxic", toxicity(F.col("text"), lexicon)["score"].alias("score")
    )
    errors = scored_docs.agg(
        *[
            F.count_if((1 - (1 - score) ** scale >= TOXICITY_THRESHOLD) != is_toxic)
            for scale in _CALIBRATION_SCALES
        ]
    ).first()
    scale = _CALIBRATION_SCALES[errors.index(min(errors))]
    return {entry: 1 - (1 - strength) ** scale for entry, strength in lexicon.items()}


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)


def _explode_word_and_stems() -> Column:
    """Explode ``word`` into one row for the word itself and one for each of its stems."""
    word, marker = F.col("word"), F.lit(STEM_MARK)
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), marker))
        for length in _STEM_LENGTHS
    ]
    return F.explode(F.array_compact(F.array(word, *stems))).alias("entry")


def _count_toxic_uses(docs: DataFrame) -> DataFrame:
    """Count independent uses of each entry, deduplicating occurrences that share a preceding or following word.

    Different words with the same stem count separately, but the total is capped at twice the document count.
    """
    padded = F.concat(F.array(F.lit("")), _words(), F.array(F.lit("")))
    shifted = [F.slice("words", start, F.size("words") - 2) for start in (1, 2, 3)]
    return (
        docs.select("doc_id", padded.alias("words"))
        .select(
            "doc_id", F.inline(F.arrays_zip(*shifted)).alias("before", "word", "after")
        )
        .groupBy("word", "before")
        .agg(F.min("doc_id").alias("doc_id"), F.min(F.xxhash64("after")).alias("after"))
        .groupBy("word", "after")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", _explode_word_and_stems())
        .groupBy("entry")
        .agg(F.least(F.count("*"), 2 * F.count_distinct("doc_id")).alias("toxic_uses"))
    )


def _count_clean_uses(docs: DataFrame) -> DataFrame:
    doc_freqs = (
        docs.select(F.explode(F.array_distinct(_words())).alias("word"))
        .groupBy("word")
        .count()
    )
    return (
        doc_freqs.select("count", _explode_word_and_stems())
        .groupBy("entry")
        .agg(F.sum("count").alias("clean_uses"))
    )
