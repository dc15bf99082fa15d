"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row tag digest content count names mentions whole key size class anchor toxic listed_id _range a.b".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with extra columns to test for name collisions."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    ).coalesce(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random pronounceable words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(tokens)
