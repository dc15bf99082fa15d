import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lienbook.llm import mixing, queries
from lienbook.session import create_small_dataframe
from tests.llm.corpus import documents, words
from tests.support import collect_sorted_rows


def compute_targets_by_redistribution(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def test_source_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(1)
    doc_counts = {"hot": 300, "Zed": 40, "a": 3, "é": 25, "b": 1, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "no id", "a"),
        (900, None, "blank"),
        (901, " \t", "blank"),
        (902, "w " * 500, "hot"),
    ]
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))

    docs_df = documents(spark, rows)
    doc_sizes_df, plan, placements_df = queries.build_curriculum(docs_df)
    result = mixing.summarize_document_usage(
        doc_sizes_df, plan, placements_df
    ).collect()
    targets = compute_targets_by_redistribution(sizes)
    sampled_sizes = Counter()
    assert len(result) == len(rows)
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )

    ordered_rows = mixing.in_training_order(docs_df, placements_df).collect()
    assert [row.position for row in ordered_rows] == [
        0,
        *accumulate(len(words(row.text)) for row in ordered_rows),
    ][:-1]
    assert (
        sum(row.size for row in ordered_rows) == sampled_sizes.total()
        and ordered_rows[0].tag == "tag"
    )

    rerun_df = mixing.summarize_document_usage(
        *queries.build_curriculum(documents(spark, rows[::-1], partitions=5))
    )
    assert Counter(collect_sorted_rows(rerun_df, "doc_id", "taken")) == Counter(
        (row.doc_id, row.taken) for row in result
    )


def test_source_mix_follows_weight_schedules_in_each_training_quarter(spark):
    rows = [
        (doc_id, "one two", ("rising", "level", "middle", "unlisted")[doc_id % 4])
        for doc_id in range(4000)
    ]
    schedules = [
        ("rising", [0.0, 2.0]),
        ("level", [1.0]),
        ("middle", [0.0, 0.0, 4.0, None, -1.0]),
        ("absent", [9.0]),
    ]
    doc_sizes_df = mixing.compute_doc_sizes(documents(spark, rows))
    schedules = create_small_dataframe(
        spark, schedules, "source string, weights array<double>"
    )
    plan = mixing.plan_sources(doc_sizes_df, schedules, budget=4800)
    sizes_by_quarter = defaultdict(lambda: [0, 0, 0, 0])
    for row in mixing.place(doc_sizes_df, plan).collect():
        sizes_by_quarter[row.source][int(row.progress * 4)] += row.size
    assert sizes_by_quarter == {
        "rising": [100, 300, 500, 700],
        "level": [400] * 4,
        "middle": [0, 800, 800, 0],
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, rows):
    result_df = mixing.summarize_document_usage(
        *queries.build_curriculum(documents(spark, rows))
    )
    assert collect_sorted_rows(result_df, "doc_id", "target", "taken") == [
        (row[0], 0.0, 0) for row in rows
    ]
