import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lienbook.llm import queries
from lienbook.llm.cgk import find_best_match_end
from lienbook.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from lienbook.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def compute_substring_edit_distances(pattern, text):
    """Return, for each offset in the text, the minimum edit distance from the pattern to a substring ending there."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_char != text_char),
                )
            )
    return row


def add_typos(rng, text, num_edits):
    """Corrupt the text with ``num_edits`` random character insertions, substitutions or deletions."""
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        edit_type = rng.randrange(3)
        chars[index : index + (edit_type > 0)] = "q" * (edit_type < 2)
    return "".join(chars)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=80).map(str.encode),
    st.text("abc", max_size=100).map(str.encode),
)
def test_best_match_returns_exact_edit_distance(pattern, text):
    distances = compute_substring_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_recall_against_exact_search_at_max_edit_distance(spark):
    rng = random.Random(5)
    items = [
        generate_text(rng, rng.randint(12, 50)).replace("ä", "y") for _ in range(60)
    ]
    injected_leaks = [(i % 60, 0.1 if i < 300 else 0.2) for i in range(360)]
    texts = [
        f"{generate_text(rng, 5)} {add_typos(rng, items[item_id], int(edit_rate * len(items[item_id])))} {generate_text(rng, 5)}"
        for item_id, edit_rate in injected_leaks
    ]
    expected = set()
    for doc_id, (text, (item_id, _)) in enumerate(
        zip(texts, injected_leaks, strict=True)
    ):
        distance, _ = find_best_match_end(
            items[item_id].encode(), " ".join(text.split()).encode()
        )
        if distance <= len(items[item_id]) // 10:
            expected.add((doc_id, item_id, distance))

    docs_df = documents(
        spark, enumerate([*texts, *[generate_text(rng, 200) for _ in range(100)]])
    )
    leaks_df = find_leaks(
        docs_df, create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    ).selectExpr("doc_id", "inline(leaks)")
    actual = set(collect_sorted_rows(leaks_df, "doc_id", "item_id", "distance"))
    assert actual <= expected and len(actual) >= 0.9 * len(expected) >= 270


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=1200)]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, search):
    rng = random.Random(6)
    short_item = generate_text(rng, 15)
    long_item = generate_text(rng, 300)
    cjk_item = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 30)))
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (None, cjk_item),
        (4, None),
        (5, ""),
        (6, "yes"),
    ]
    reformatted_item = short_item.upper().replace(" ", "!!\n")
    rows = [
        (1, short_item),
        (2, f"İß 😀 ({reformatted_item}) and on"),
        (3, f"{generate_text(rng, 100_000)} {short_item}"),
        (4, long_item[: len(long_item) * 2 // 3]),
        (None, f"前言{cjk_item}后记"),
        *[
            (6, None),
            (7, ""),
            (8, "yes"),
            (8, "yes"),
            (1, short_item[:50]),
            (9, short_item[50:]),
        ],
    ]
    docs_df = documents(spark, rows, partitions=1)
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    leaks = (
        find_leaks(docs_df, benchmark_df, search)
        .selectExpr("doc_id", "text", "inline(leaks)")
        .collect()
    )
    assert {(row.doc_id, row.item_id) for row in leaks} == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (None, None),
    }
    spans = [row.text[row.start : row.end] for row in leaks if row.doc_id != 4]
    assert spans == [short_item, reformatted_item, short_item, cjk_item]

    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    assert (
        clean_df.columns == docs_df.columns
        and [tuple(row[:2]) for row in clean_df.collect()] == rows[5:]
    )


def test_handles_empty_inputs(spark):
    assert collect_sorted_rows(
        find_leaks(
            documents(spark, [(1, "text")]),
            create_small_dataframe(spark, [], ITEMS_SCHEMA),
        ),
        "leaks",
    ) == [([],)]
    assert (
        find_leaks(
            documents(spark, []),
            create_small_dataframe(spark, [(1, "an item " * 9)], ITEMS_SCHEMA),
        ).count()
        == 0
    )


def test_benchmark_leaks_flags_exactly_the_verbatim_matches(spark, sample_book):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(text)
        for (text,) in collect_sorted_rows(
            queries.read_table(spark, sample_book, "benchmark"), "text"
        )
    ]
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_book, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_book), "doc_id", "contaminated"
        )
        == expected
    )
