import json
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lienbook.llm import queries
from lienbook.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(FILE)
COUNTER = PrefixCounter(json.loads(Path(FILE).read_text(encoding="utf-8")))

EDGE_CASE_FRAGMENTS = [
    *"' 's 'R 're 'Ve 'l l e d t the Un believ able 42 ½ !? <| |> <|endoftext|> <|startoftext|> </w>".split(),
    *"İ ß ΣΣ ǅ é 中文 한 😀 ﬁ".split(),
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u200b\u0301\u0327\u0338\u0f73\u1112\u1161\u11ab\u212b\u09c7\u09be",
]


def tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(max_examples=800, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
    ).map("".join)
)
def test_prefix_counts_match_reference_tokenizer(text):
    assert COUNTER.tables([text])[0].tolist() == [
        tokens(text[:end]) for end in range(len(text) + 1)
    ]


def test_counts_match_reference_for_vocabulary_tokens_and_random_pairs():
    subwords = [
        token.removesuffix("</w>") for token in sorted(REFERENCE_TOKENIZER.get_vocab())
    ]
    texts = [
        *subwords,
        *map(str.__add__, subwords, random.Random(0).sample(subwords, len(subwords))),
    ]
    expected = map(
        len, REFERENCE_TOKENIZER.encode_batch(texts, add_special_tokens=False)
    )
    assert [table[-1] for table in COUNTER.tables(texts)] == list(expected)


@pytest.mark.parametrize("unit", ["a", "ab", "'", "e\u0301", "中", "x1"])
def test_long_word_is_counted_without_truncation(unit):
    assert COUNTER.tables([unit * 20_000])[0][-1] == tokens(unit * 20_000)


def test_counts_and_truncation_offsets_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "Unbelievable, isn't it?",
        "Unbelievable, isn't it?",
        "many words " * 30_000,
    ]
    docs = documents(spark, zip([1, 2, None, 4, 4, 5], texts, strict=True))
    counts_df = count_tokens(
        docs, FILE, budgets={"fits": 1}, keep_table=True
    ).withColumns(
        {
            "in_five": tokens_in_prefix(F.col("prefix_tokens"), F.lit(5)),
            "fits_again": longest_prefix_within(F.col("prefix_tokens"), F.lit(1)),
        }
    )
    rows = counts_df.drop("prefix_tokens").collect()
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len(text or ""), tokens(text)) for text in texts
    ]
    assert [row.in_five for row in rows] == [tokens((text or "")[:5]) for text in texts]
    assert (
        [row.fits for row in rows]
        == [row.fits_again for row in rows]
        == [0, 0, 2, 12, 12, 5]
    )
    assert tokens("Unbelievab") > 1


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert count_tokens(documents(spark, []), FILE).count() == 0
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )


def test_token_counts_query_matches_reference_tokenizer(spark, sample_book):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_book, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), count := tokens(text), count > 2048)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, sample_book),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
