"""Corpus operators with production settings. Each query takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text). Only the tables that a query reads need to exist.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.llm import mixing
from lienbook.llm.arrays import SMALL_BATCH_CONF
from lienbook.llm.chat import format_conversations
from lienbook.llm.columns import ascii_lower
from lienbook.llm.decontamination import find_leaks
from lienbook.llm.exact_dedup import find_exact_duplicates
from lienbook.llm.jaccard import jaccard_join
from lienbook.llm.language_model import score_texts, train_language_model
from lienbook.llm.surrogates import replace_personal_data
from lienbook.llm.token_counts import count_tokens
from lienbook.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, toxicity
from lienbook.session import configured
from lienbook.storage.scratch import materialize_to_scratch

log = logging.getLogger(__name__)

# DuckDB SQL reference implementations of some queries, which tests compare against.
SQL_FOLDER = Path(__file__).with_name("sql")

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# All sources start with equal weight, then diverge so that their mean weights are 1, 2 and 3.
SOURCE_SCHEDULES = ((1, 1), (1, 3), (1, 5))

# Spark config key for the surrogate secret. If unset, a publicly known key is used, which is only suitable for trials.
SURROGATE_KEY_SETTING = "spark.lienbook.surrogate.secret"
TRIAL_SURROGATE_KEY = "trial"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_lexicon(spark: SparkSession, folder: str) -> dict[str, float]:
    """Learn a lexicon of toxic terms from the labelled documents, holding out a third of the labels."""
    labels = read_table(spark, folder, "labels").where(~_is_in_fold(3, 1))
    return learn_lexicon(read_table(spark, folder, "documents"), labels)


def build_curriculum(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, source plan and placements for a corpus-sized mix of up to three epochs per source."""
    doc_sizes = mixing.compute_doc_sizes(docs)
    plan = mixing.plan_sources(
        doc_sizes,
        mixing.assign_schedules_round_robin(doc_sizes, SOURCE_SCHEDULES),
        max_epochs=3,
    )
    return doc_sizes, plan, mixing.place(doc_sizes, plan)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    tokenizer = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer,
        budgets={"fitting_chars": CONTEXT_TOKENS},
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "fitting_chars"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the training order."""
    return mixing.summarize_document_usage(
        *build_curriculum(read_table(spark, folder, "documents"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity(F.col("text"), toxicity_lexicon(spark, folder))
    return read_table(spark, folder, "documents").select(
        "doc_id",
        _is_in_fold(3, 1).alias("held_out"),
        scored["score"].alias("score"),
        (scored["score"] >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size(scored["clauses"]).alias("n_clauses"),
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the number and kinds of replacements."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if key == TRIAL_SURROGATE_KEY:
        log.warning(
            "%s is not set, so the surrogates are made with a public key",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text"), key
    ).select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(10, 0)
    with configured(spark, SMALL_BATCH_CONF):
        model = train_language_model(docs.where(~held_out))
        scores = materialize_to_scratch(score_texts(docs, model), "text-scores")
    train_tokens = F.lit(model.store.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest ID in each group."""
    describe = {"text_sha256": lambda text: F.sha2(text, 256)}
    docs = read_table(spark, folder, "documents")
    return find_exact_duplicates(
        docs, normalize=ascii_lower, keep="largest", describe=describe
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as one training text with turn markers, along with the spans included in the loss."""
    return format_conversations(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count, the closest item and its edit distance."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    closest = F.array_min(
        F.arrays_zip(
            F.col("leaks.distance").alias("edits"), F.col("leaks.item_id").alias("item")
        )
    )
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        closest["item"].alias("closest_item"),
        closest["edits"].alias("edit_distance"),
    )


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Rows with a null ID belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
