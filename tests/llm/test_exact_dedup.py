from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lienbook.llm import columns
from lienbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import ascii_lower, documents
from tests.support import collect_sorted_rows

LONG_TEXT = "long " * 200_000
ROWS = [
    *[(doc_id, "Hot" if doc_id % 2 else "hOT") for doc_id in range(100, 400)],
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Ä"),
        (5, "ä"),
        (6, "twice"),
        (6, "twice"),
        (6, "other"),
        (-7, "hot"),
    ],
    *[
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (8, LONG_TEXT + "a"),
        (9, LONG_TEXT + "b"),
        (10, LONG_TEXT + "A"),
    ],
]


@pytest.mark.parametrize(
    ("keep", "content_hash"),
    [("smallest", F.md5), ("largest", F.md5), ("largest", F.length)],
)
def test_deduplicates_by_exact_content_despite_hash_collisions(
    spark, keep, content_hash
):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected, expected_deduped = Counter(), Counter()
    for text, ids in ids_by_text.items():
        keep_id = {"smallest": min, "largest": max}[keep](
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected.update(
            (member_id, keep_id, len(ids), i == ids.index(keep_id), len(text))
            for i, member_id in enumerate(ids)
        )
        expected_deduped[keep_id, text] += 1

    docs_df = documents(spark, ROWS)
    options = {
        "normalize": columns.ascii_lower,
        "keep": keep,
        "content_hash": content_hash,
    }
    assert (
        Counter(
            collect_sorted_rows(
                find_exact_duplicates(docs_df, describe={"chars": F.length}, **options)
            )
        )
        == expected
    )
    deduped_df = drop_exact_duplicates(docs_df, **options)
    assert deduped_df.columns == docs_df.columns
    assert (
        Counter(
            (doc_id, ascii_lower(text))
            for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
        )
        == expected_deduped
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
