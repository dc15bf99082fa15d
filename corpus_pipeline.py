"""Build a training curriculum from raw documents: toxicity filtering, deduplication, decontamination, source mixing.

Each stage takes a SparkSession, the previous stage's output and the directory of auxiliary tables (``labels``, the
labelled ``documents``, and ``benchmark``). Every stage except the last preserves its input columns. See the operator
docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from lienbook.llm import mixing
from lienbook.llm.columns import ascii_lower
from lienbook.llm.decontamination import drop_contaminated
from lienbook.llm.exact_dedup import drop_exact_duplicates
from lienbook.llm.jaccard import drop_near_duplicates
from lienbook.llm.queries import build_curriculum, read_table, toxicity_lexicon
from lienbook.llm.toxicity import drop_toxic
from lienbook.storage.scratch import materialize_to_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, normalize=ascii_lower, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.75). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with up to 10% of the item edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, sampled according to the source mix. Texts with no words are excluded."""
    _, _, placements = build_curriculum(docs)
    return mixing.in_training_order(docs, placements)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
