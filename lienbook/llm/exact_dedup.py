"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Only rows whose hash occurs more than once are compared. The comparison uses partial aggregation, so even a heavily
duplicated text is shuffled only once per task. A hash collision can cost time but never merges different texts.

Null text is treated as empty. Identical rows count as ordinary duplicates, and exactly one row per group is kept. A row
with a null ``doc_id`` is kept only if every id in its group is null. Empty input produces an empty result.
"""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.llm.columns import null_to_empty, split_by_id, row_as_struct
from lienbook.operators.skew import broadcast_if_small
from lienbook.storage.scratch import materialize_to_scratch

KeepStrategy = Literal["smallest", "largest"]
TextFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextFunction = lambda text: text,
    keep: KeepStrategy = "smallest",
    describe: Mapping[str, TextFunction] | None = None,
    content_hash: TextFunction = F.md5,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size`` and ``kept`` for each input row.

    Texts are duplicates if they are identical after ``normalize``. ``describe`` defines extra columns to compute from
    the normalised text in the same scan.
    """
    content = normalize(null_to_empty("text"))
    details = F.struct(
        "doc_id",
        *[function(content).alias(name) for name, function in (describe or {}).items()],
    )
    hashed = docs.select(
        "doc_id", content_hash(content).alias("digest"), details.alias("details")
    )
    # Materialise so that the tag is a stable row id that distinguishes identical rows.
    hashed = materialize_to_scratch(
        hashed.withColumn("tag", F.monotonically_increasing_id()), "content-hashes"
    )
    groups = materialize_to_scratch(
        _group_duplicates(hashed, ["digest"], keep).where("group_size > 1"),
        "hash-groups",
    )

    candidates, _ = split_by_id(docs, _get_member_ids(groups, hashed))
    candidates = candidates.select(
        "doc_id",
        content_hash(content).alias("digest"),
        content.alias("content"),
        details.alias("details"),
    )
    texts_per_hash = (
        candidates.select("digest", "content").distinct().groupBy("digest").count()
    )
    collisions = texts_per_hash.where("count > 1").select("digest")

    annotated = hashed.join(broadcast_if_small(groups), "digest", "left")
    if collisions.count():
        collisions = broadcast_if_small(
            materialize_to_scratch(collisions, "hash-collisions")
        )
        collision_rows = candidates.join(collisions, "digest", "left_semi").withColumn(
            "tag", F.monotonically_increasing_id()
        )
        collision_rows = materialize_to_scratch(collision_rows, "collided-texts")
        resolved = collision_rows.join(
            materialize_to_scratch(
                _group_duplicates(collision_rows, ["content"], keep), "text-groups"
            ),
            "content",
        ).drop("content")
        annotated = annotated.join(collisions, "digest", "left_anti").unionByName(
            resolved
        )

    is_unique = F.col("group_size").isNull()
    return annotated.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("tag") == F.col("keep_tag"))).alias("kept"),
        *[F.col("details")[name].alias(name) for name in describe or {}],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextFunction = lambda text: text,
    keep: KeepStrategy = "smallest",
    content_hash: TextFunction = F.md5,
) -> DataFrame:
    """Return the deduplicated rows with all their columns. Ties on id and text are broken deterministically."""
    content = normalize(null_to_empty("text"))
    hashed = materialize_to_scratch(
        docs.select("doc_id", content_hash(content).alias("digest")), "content-hashes"
    )
    groups = materialize_to_scratch(
        hashed.groupBy("digest").count().where("count > 1"), "hash-groups"
    )
    candidates, unique_docs = split_by_id(docs, _get_member_ids(groups, hashed))

    row = row_as_struct(candidates)
    retained_row = F.min_by(row, _dedup_sort_key(keep, F.xxhash64(F.to_json(row))))
    deduplicated = candidates.groupBy(content_hash(content), content).agg(
        retained_row.alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _dedup_sort_key(keep: KeepStrategy, tiebreaker: Column) -> Column:
    """Build a sort key whose minimum identifies the row to keep."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull(),
        doc_id if keep == "smallest" else F.bitwise_not(doc_id),
        tiebreaker,
    )


def _group_duplicates(df: DataFrame, keys: list[str], keep: KeepStrategy) -> DataFrame:
    row_key = F.struct(F.col("doc_id").alias("keep_id"), F.col("tag").alias("keep_tag"))
    retained_key = F.min_by(row_key, _dedup_sort_key(keep, F.col("tag")))
    grouped = df.groupBy(*keys).agg(
        F.count("*").alias("group_size"), retained_key.alias("keeper")
    )
    return grouped.select(*keys, "group_size", "keeper.*")


def _get_member_ids(groups: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return the ids of all group members. Texts are fetched by id, which unlike the hash is never a hot key."""
    members = hashed.join(
        broadcast_if_small(groups.select("digest")), "digest", "left_semi"
    )
    return materialize_to_scratch(members.select("doc_id").distinct(), "group-members")
