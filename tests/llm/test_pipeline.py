import random

import pytest

import corpus_pipeline
from lienbook.session import create_small_dataframe
from lienbook.storage.scratch import materialize_to_scratch
from tests.llm.corpus import documents, generate_text, replace_random_words
from tests.support import collect_sorted_rows

RNG = random.Random(7)
ITEM = generate_text(RNG, 30)
STORY = generate_text(RNG, 300)
ROWS = [
    # Synthetic insult to exercise the toxicity filter.
    (1, f"{STORY}. You are an idiot."),
    *[
        (2, STORY),
        (3, STORY.replace("b", "B")),
        (4, replace_random_words(RNG, STORY, 2)),
    ],
    (5, f"{generate_text(RNG, 50)} {ITEM} {generate_text(RNG, 50)}"),
    *[
        (6, None),
        (7, ""),
        (8, "said twice"),
        (8, "said twice"),
        (None, "without an id"),
        (9, generate_text(RNG, 50_000)),
    ],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, [(*row, None) for row in ROWS]).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_dataframe(spark, [(9, 0)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs_df.columns
    remaining_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_to_scratch(stage(spark, docs_df, folder), name)
        remaining_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert remaining_ids_by_stage == {
        "toxicity": [None, 2, 3, 4, 5, 6, 7, 8, 8, 9],
        "exact_dedup": [None, 3, 4, 5, 7, 8, 9],
        "jaccard_join": [None, 3, 5, 7, 8, 9],
        "decontamination": [None, 3, 7, 8, 9],
        "source_mix": [None, 3, 8, 9],
    }


def test_pipeline_handles_empty_inputs(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
