import random

import pytest
from pyspark.sql import functions as F

from lienbook.llm import queries
from lienbook.llm.abuse_grammar import ClauseScorer
from lienbook.llm.toxicity import SEED_LEXICON, drop_toxic, learn_lexicon, toxicity
from lienbook.llm.transducers import Transducer
from lienbook.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

# The abusive sentences in this file are synthetic test data.
SCORER = ClauseScorer(SEED_LEXICON)
LABELS_SCHEMA = "doc_id long, toxic int"


def test_composed_transducer_matches_sequential_application():
    swap = Transducer.from_rule(
        "ab",
        False,
        lambda odd, symbol: (not odd, "b" if odd else symbol, 2.0 if odd else 1.0),
    )
    repeat = Transducer.from_rule(
        "ab", "", lambda prev, symbol: (symbol, symbol, 3.0 if symbol == prev else 1.0)
    )
    text = random.Random(0).choices("ab", k=50)
    swap_output = list(swap.run(text))
    repeat_output = repeat.run(symbol for symbol, _ in swap_output)
    expected = [
        (symbol, weight1 * weight2)
        for (_, weight1), (symbol, weight2) in zip(
            swap_output, repeat_output, strict=True
        )
    ]
    assert list(swap.compose(repeat).run(text)) == expected


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("you are an idiot", True),
        ("you're such a total moron!", True),
        ("i will kill you.", True),
        ("ich werde dich töten", True),
        ("that is not fair, you idiot", True),
        ("he said no. you are an idiot", True),
        ("you are not an idiot", False),
        ("you aren’t stupid", False),
        ("i will never hurt you", False),
        ("she said you are an idiot", False),
        ('the note read "stop. i will kill you" and no more', False),
        ("i am such an idiot", False),
        ("what a stupid mistake", False),
        ("we will kill the process", False),
        ("an idiotypic antibody for you", False),
    ],
)
def test_score_depends_on_clause_context(text, is_toxic):
    assert (SCORER.score(text)["score"] >= 0.7) == is_toxic


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark):
    long_text = "Fine words here. " * 50_000 + "You idiot"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (3, "kind"),
            (3, "kind"),
            (None, "I will stab you"),
        ],
    )
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "kind"),
        (3, "kind"),
    ]
    clauses = docs.select(
        "text", F.inline(toxicity(F.col("text"))["clauses"])
    ).collect()
    assert {(row.text[row.start : row.end], row.kind) for row in clauses} == {
        ("You idiot", "insult"),
        ("I will stab you", "threat"),
    }
    assert drop_toxic(documents(spark, [])).count() == 0


def test_lexicon_learns_stems_and_ignores_duplicate_documents(spark):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(rng, 9)} xqwy{generate_text(rng, 1)} {generate_text(rng, 9)}"
        for _ in range(20)
    ]
    texts = [
        *toxic_texts,
        *[f"{toxic_texts[0]} harmless bystander"] * 20,
        *[generate_text(rng, 20) for _ in range(400)],
        None,
        "stupid",
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (50, None),
    ]
    lexicon = learn_lexicon(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    scorer = ClauseScorer(lexicon)
    assert scorer.score("an unseen xqwyzzz")["score"] > 0.9
    assert scorer.score("harmless bystander")["score"] == 0
    assert lexicon["stupid"] < lexicon["idiot"] == SEED_LEXICON["idiot"]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark, labels):
    assert (
        learn_lexicon(
            documents(spark, [(1, "a text")]),
            create_small_dataframe(spark, labels, LABELS_SCHEMA),
        )
        == SEED_LEXICON
    )


def test_held_out_accuracy(spark, sample_book):
    scores = queries.toxicity_scores(spark, sample_book).where("held_out")
    outcomes = collect_sorted_rows(
        scores.join(queries.read_table(spark, sample_book, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 2 * false_negatives and false_positives <= 0.02 * len(
        outcomes
    )
