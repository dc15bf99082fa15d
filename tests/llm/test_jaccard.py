import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lienbook.llm.components import connected_components
from lienbook.llm.jaccard import JoinPartitioning, drop_near_duplicates, jaccard_join
from lienbook.llm.prefix_tree import OrderedSets, find_similar_sets
from lienbook.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text, replace_random_words, words
from tests.support import collect_sorted_rows

FINE_GRAINED_LAYOUT = JoinPartitioning(
    shingles_per_bucket=300, hot_documents=4, max_hot_shingles=60, sets_per_slice=7
)


def brute_force_jaccard_join(rows, width=5, percent=75):
    """Compute the expected Jaccard join result by comparing all document pairs."""
    shingles = {}
    for doc_id, text in rows:
        tokens = words(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    )


def make_overlapping_corpus():
    rng = random.Random(3)
    hot_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 80)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    long_text = generate_text(rng, 20_000)
    texts = [
        *edit_chain,
        *[replace_random_words(rng, hot_text, rng.randint(0, 4)) for _ in range(60)],
        *[f"{generate_text(rng, rng.randint(1, 14))} {footer}" for _ in range(40)],
        *[
            long_text,
            replace_random_words(rng, long_text, 300),
            long_text[: len(long_text) // 2],
        ],
        *[
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            " One\ttwo ",
            "Ä b",
            "ä b",
            "la " * 9,
            "la " * 6,
        ],
        # Sharing 3 of 4 shingles is exactly at the threshold; sharing 2 of 3 is below it.
        *["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("layout", "width", "percent"),
    [
        (JoinPartitioning(), 5, 75),
        (FINE_GRAINED_LAYOUT, 5, 75),
        (FINE_GRAINED_LAYOUT, 2, 90),
    ],
)
def test_jaccard_join_matches_brute_force(spark, layout, width, percent):
    rows = make_overlapping_corpus()
    joined_df = jaccard_join(
        documents(spark, rows),
        shingle_words=width,
        threshold=percent / 100,
        layout=layout,
    )
    assert collect_sorted_rows(joined_df) == brute_force_jaccard_join(
        rows, width, percent
    )


def test_counts_dense_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("slices were compared")

    rng = random.Random(8)
    original = generate_text(rng, 400)
    rows = [(doc_id, replace_random_words(rng, original, 3)) for doc_id in range(1500)]
    monkeypatch.setattr("lienbook.llm.jaccard._link", fail_if_called)
    assert set(
        collect_sorted_rows(
            jaccard_join(documents(spark, rows)), "component_id", "n_links"
        )
    ) == {(0, 1499)}


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=400, deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_trie_finds_exactly_the_similar_pairs_with_owned_first_shared_token(
    indexed, probes, threshold
):
    def total_weight(tokens):
        return sum(token % 3 + 1 for token in tokens)

    def to_ordered_sets(sets):
        tokens = np.array([token for members, _ in sets for token in sorted(members)])
        sizes = np.array(
            [total_weight(members) + unique_count for members, unique_count in sets]
        )
        offsets = np.cumsum([0, *[len(members) for members, _ in sets]])
        return OrderedSets(sizes, offsets, tokens, tokens % 3 + 1, tokens != 1)

    expected = {
        (row, probe)
        for row, (left, left_unique_count) in enumerate(indexed)
        for probe, (right, right_unique_count) in enumerate(probes)
        if total_weight(left & right)
        >= threshold
        * (total_weight(left | right) + left_unique_count + right_unique_count)
        and min(left & right) != 1
    }
    actual = find_similar_sets(
        to_ordered_sets(indexed), to_ordered_sets(probes), threshold
    )
    assert sorted(
        (row, probe) for row, matches in actual for probe in matches
    ) == sorted(expected)


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A b"),
            (3, "a a"),
            (3, "z"),
            (None, "a b"),
            (4, None),
        ],
    )
    assert collect_sorted_rows(jaccard_join(docs_df)) == [
        (None, 1, None, 0),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 3, 0),
        (4, 0, 4, 0),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, "z"),
        (4, None),
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (7, 7),
        (None, 3),
        (999, 200),
    ]
    expected = [
        *[(node, 0) for node in range(1, 100)],
        *[(node, 200) for node in (*range(201, 300), 999)],
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges, "one long, other long")
            )
        )
        == expected
    )
