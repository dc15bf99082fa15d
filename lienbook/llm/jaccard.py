"""Exact Jaccard similarity self-join of word shingle sets using prefix trees.

1. Count every shingle across the corpus. A shingle unique to one document only contributes to that document's set
   size. Shingles that occur in exactly the same documents are merged into one weighted *token*, and tokens are
   ordered globally from rare to frequent.
2. Group mutually similar documents with the same tokens and size into an equivalence *class* with one representative.
3. Apply prefix filtering: two similar sets must share a token in their *prefixes*. Each token has an *anchor*, the
   first document containing it, and each set is routed to the anchors of its prefix. Near-duplicates mostly share
   anchors, so each set has only a few.
4. At a hot anchor, the sets that are close to the common core of tokens form a *clique*. They are guaranteed to link,
   so their links are counted without pairwise comparison.
5. Split the sets at each anchor into slices of bounded size. Each pair of slices is one task that builds and traverses
   a trie (:mod:`lienbook.llm.prefix_tree`). A task returns link counts and a spanning forest, never pairs.

Nothing is sampled or capped. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lienbook.llm import arrays
from lienbook.llm.columns import (
    bucket_count,
    get_shuffle_partitions,
    split_by_id,
    row_as_struct,
)
from lienbook.llm.components import connected_components
from lienbook.llm.prefix_tree import OrderedSets, find_similar_sets
from lienbook.operators.skew import broadcast_if_small
from lienbook.storage.scratch import checkpoint, materialize_to_scratch

# Slices with fewer sets than this do not justify the overhead of a separate task.
_SMALL_SLICE = 64


@dataclass(frozen=True)
class JoinPartitioning:
    """Settings that control how the join is partitioned into tasks. They do not affect the result.

    Shingles that occur in at least ``hot_documents`` documents are salted across all buckets. Only the
    ``max_hot_shingles`` most frequent are salted, which bounds the size of the broadcast list.
    """

    shingles_per_bucket: int = 1_000_000
    hot_documents: int = 500
    max_hot_shingles: int = 1_000_000
    sets_per_slice: int = 512
    tokens_per_slice: int = 100_000


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    layout: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked when the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is
    the smallest id in the document's connected component, and ``n_links`` counts its direct neighbours.

    A set holds the distinct shingles of ``shingle_words`` words, with ASCII letters lowercased. A shorter text is one
    shingle; a null or blank text has an empty set and no links. Rows are deduplicated by ``doc_id``, keeping the text
    that sorts last. A row with a null id has no links and a null component. Other columns are ignored.
    """
    return _similarity_join(
        _deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        threshold,
        layout,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    layout: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, and all rows with a null id."""
    docs = _deduplicate_by_id(docs)
    joined = _similarity_join(
        docs.select("doc_id", "text"), shingle_words, threshold, layout
    )
    return split_by_id(
        docs,
        materialize_to_scratch(
            joined.where("doc_id != component_id").select("doc_id"), "near-copies"
        ),
    )[1]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    counts = (
        docs.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
    )
    duplicate_ids = counts.where("rows > 1").select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicates, unique_docs = split_by_id(
        docs, materialize_to_scratch(duplicate_ids, "repeated-ids")
    )
    row = row_as_struct(duplicates)
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return unique_docs.union(
        materialize_to_scratch(deduplicated.select("row.*"), "resolved-ids")
    )


def _similarity_join(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    layout: JoinPartitioning,
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))

    sizes, repeated_shingles = _count_shingles_per_chunk(texts, shingle_words)
    tokens = _shared_tokens(
        texts.where("doc_id IS NOT NULL"),
        sizes,
        repeated_shingles,
        shingle_words,
        layout,
    )
    members = materialize_to_scratch(
        _candidate_sets(tokens, sizes, threshold), "ordered-sets"
    )
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        *[
            F.first(name).alias(name)
            for name in ("n_shingles", "tokens", "weights", "anchors")
        ],
    )
    classes = materialize_to_scratch(
        classes.withColumn("homes", _prefix_anchors(threshold)), "classes"
    )
    links = materialize_to_scratch(_find_links(classes, threshold, layout), "links")

    components = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    class_results = (
        classes.select("class", "set_id", "copies")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(components, "set_id", "left")
        .selectExpr(
            "class",
            "coalesce(component, set_id) AS component",
            "zeroifnull(links) + copies - 1 AS links",
        )
    )
    doc_results = members.select("doc_id", "class").join(
        broadcast_if_small(materialize_to_scratch(class_results, "class-outcomes")),
        "class",
    )
    return sizes.join(doc_results, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "zeroifnull(links) AS n_links",
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, ordered by row."""
    words = arrays.hash_words(texts)
    starts = np.cumsum(words.per_row) - words.per_row
    counts = np.maximum(words.per_row - shingle_words + 1, np.minimum(words.per_row, 1))
    rows = np.repeat(np.arange(len(texts)), counts)
    shingle_starts = arrays.ranges(starts, counts)

    window_hashes = words.hashes.copy()
    for offset in range(1, min(shingle_words, len(window_hashes))):
        extended = arrays.extend_hashes(window_hashes[:-offset], words.hashes[offset:])
        np.copyto(
            window_hashes[:-offset],
            extended,
            where=words.rows[:-offset] == words.rows[offset:],
        )
    hashes = window_hashes[shingle_starts]
    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
    distinct_idx = arrays.run_starts(rows, hashes)
    return rows[distinct_idx], hashes[distinct_idx].view(np.int64)


def _build_postings(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: distinct shingles, posting list offsets and lengths, and the concatenated doc ids."""
    order = np.argsort(hashes)
    starts = arrays.run_starts(hashes[order])
    return (
        hashes[order[starts]],
        starts,
        np.diff(starts, append=len(order)),
        doc_ids[order],
    )


def _count_shingles_per_chunk(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Compute set sizes and the shingles repeated within a chunk (the hot shingle candidates) in a single scan."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            rows, hashes = _shingle_sets(chunk["text"], shingle_words)
            null_shingles = pa.nulls(len(chunk), pa.int64())
            sizes = np.bincount(rows, minlength=len(chunk))
            yield pa.record_batch(
                {"shingle": null_shingles, "doc_id": chunk["doc_id"], "count": sizes}
            )
            shingles, starts, counts, postings = _build_postings(
                hashes, chunk["doc_id"].fill_null(0).to_numpy()[rows]
            )
            min_ids = np.minimum.reduceat(postings, starts)
            is_repeated = counts > 1
            yield pa.record_batch(
                {
                    "shingle": shingles[is_repeated],
                    "doc_id": min_ids[is_repeated],
                    "count": counts[is_repeated],
                }
            )

    chunk_counts = materialize_to_scratch(
        texts.mapInArrow(count_shingles, "shingle long, doc_id long, count long"),
        "shingle-counts",
    )
    sizes = chunk_counts.where("shingle IS NULL").selectExpr(
        "doc_id", "count AS n_shingles"
    )
    return sizes, chunk_counts.where("shingle IS NOT NULL")


def _shared_tokens(
    texts: DataFrame,
    sizes: DataFrame,
    repeated_shingles: DataFrame,
    shingle_words: int,
    layout: JoinPartitioning,
) -> DataFrame:
    """Return ``doc_id``, ``token``, ``anchor`` and a partial token ``weight`` for shingles shared between documents."""
    spark = texts.sparkSession
    [total_shingles] = sizes.agg(F.zeroifnull(F.sum("n_shingles"))).first()
    num_buckets = np.uint64(
        bucket_count(spark, total_shingles, layout.shingles_per_bucket)
    )
    frequent = repeated_shingles.groupBy("shingle").agg(
        F.sum("count").alias("count"), F.min("doc_id").alias("anchor")
    )
    frequent = frequent.where(F.col("count") >= layout.hot_documents).orderBy(
        F.desc("count"), "shingle"
    )
    hot_table = frequent.limit(layout.max_hot_shingles).toArrow().sort_by("shingle")
    hot_shingles = spark.sparkContext.broadcast(
        {name: hot_table[name].to_numpy() for name in hot_table.column_names}
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, 2 * arrays.CHUNK_BYTES):
            rows, hashes = _shingle_sets(chunk["text"], shingle_words)
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            partition_keys = hashes.astype(np.uint64)
            salted, _ = arrays.find_sorted(hot_shingles.value["shingle"], hashes)
            partition_keys[salted] = arrays.mix64(doc_ids[salted])
            yield arrays.pack_by_bucket(
                partition_keys % num_buckets, hashes=hashes, doc_ids=doc_ids
            )

    def build_tokens(bucket: pa.Table) -> pa.Table:
        shingles, starts, counts, postings = _build_postings(
            arrays.decompress_arrays(bucket["hashes"]),
            arrays.decompress_arrays(bucket["doc_ids"]),
        )
        anchors = np.minimum.reduceat(postings, starts)
        frequencies = counts.copy()
        # The sum fingerprints a shingle's document set, regardless of which bucket the shingle is counted in.
        fingerprints = np.add.reduceat(arrays.mix64(postings), starts)
        salted, hot_idx = arrays.find_sorted(hot_shingles.value["shingle"], shingles)
        anchors[salted], frequencies[salted] = (
            hot_shingles.value["anchor"][hot_idx],
            hot_shingles.value["count"][hot_idx],
        )
        fingerprints[salted] = shingles[salted].view(np.uint64)

        is_shared = frequencies > 1
        # The high bits order tokens by frequency in log2 steps of 0.5, and the low bits distinguish them.
        frequency_bands = (2 * np.log2(frequencies[is_shared])).astype(np.int64)
        tokens = frequency_bands << 56 | (
            arrays.mix64(fingerprints[is_shared]) >> np.uint64(8)
        ).astype(np.int64)
        tokens, first_idx, weights = np.unique(
            tokens, return_index=True, return_counts=True
        )
        first_idx = np.flatnonzero(is_shared)[first_idx]
        per_token = {"token": tokens, "anchor": anchors[first_idx], "weight": weights}
        columns = {
            name: np.repeat(values, counts[first_idx])
            for name, values in per_token.items()
        }
        return pa.table(
            {
                "doc_id": postings[arrays.ranges(starts[first_idx], counts[first_idx])],
                **columns,
            }
        )

    bucketed = texts.mapInArrow(
        partition_postings, "bucket long, hashes binary, doc_ids binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        build_tokens, "doc_id long, token long, anchor long, weight long"
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return threshold.denominator * numerator >= threshold.numerator * denominator


def _candidate_sets(
    tokens: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ordered tokens and class of each document with enough shared shingles to reach the threshold."""
    sets = (
        tokens.repartition("doc_id")
        .groupBy("doc_id", "token", "anchor")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.sum("weight").alias("shared"),
            F.collect_list(F.struct("token", "weight", "anchor")).alias("entries"),
        )
        .join(sizes, "doc_id")
        .where(_meets_threshold(F.col("shared"), F.col("n_shingles"), threshold))
        .withColumn("entries", F.sort_array("entries"))
        .selectExpr(
            "*",
            "entries.token AS tokens",
            "entries.weight AS weights",
            "entries.anchor AS anchors",
        )
    )
    # The intersection of two documents with the same tokens is exactly their non-unique shingles.
    is_collapsible = _meets_threshold(
        F.col("shared"), 2 * F.col("n_shingles") - F.col("shared"), threshold
    )
    signature = F.concat_ws(" ", "n_shingles", F.col("tokens").cast("array<string>"))
    class_id = F.when(is_collapsible, F.md5(signature)).otherwise(
        F.col("doc_id").cast("string")
    )
    return sets.select(
        "doc_id", class_id.alias("class"), "n_shingles", "tokens", "weights", "anchors"
    )


def _prefix_anchors(threshold: Fraction) -> Column:
    """Return the anchors of the prefix tokens, those from which enough weight remains to reach the threshold."""

    def accumulate_suffix(acc: Column, weight: Column) -> Column:
        remaining_weight = acc.left + weight
        is_suffix = ~_meets_threshold(remaining_weight, F.col("n_shingles"), threshold)
        return F.struct(
            remaining_weight.alias("left"),
            (acc.tokens + is_suffix.cast("int")).alias("tokens"),
        )

    suffix = F.aggregate(
        F.reverse("weights"),
        F.expr("struct(0L AS left, 0 AS tokens)"),
        accumulate_suffix,
    )
    return F.array_distinct(F.slice("anchors", 1, F.size("anchors") - suffix.tokens))


def _find_links(
    classes: DataFrame, threshold: Fraction, layout: JoinPartitioning
) -> DataFrame:
    """Return rows of ``set_id``, a partial count of its ``links``, and a ``root`` in the same component."""
    hot_anchors = (
        _explode_anchors(classes)
        .groupBy("anchor")
        .count()
        .where(F.col("count") > layout.sets_per_slice)
    )
    if not hot_anchors.count():
        return _join_slices(
            classes.withColumn("clique", F.lit(None).cast("long")), threshold, layout
        )
    members = _find_cliques(classes, checkpoint(hot_anchors), threshold)
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("set_id").alias("root")
    )
    clique_links = members.join(broadcast_if_small(checkpoint(totals)), "clique")
    classes = classes.join(
        broadcast_if_small(members.select("set_id", "clique")), "set_id", "left"
    )
    return _join_slices(classes, threshold, layout).union(
        clique_links.selectExpr("set_id", "total - copies", "root")
    )


def _explode_anchors(classes: DataFrame) -> DataFrame:
    return classes.withColumn("anchor", F.explode("homes")).drop("homes", "class")


def _find_cliques(
    classes: DataFrame, hot_anchors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``clique`` for sets guaranteed to link with every other set in their clique.

    The core of a hot anchor is the tokens found in a majority of its sets. The overlap of two sets is at least the core
    weight minus the weight each is missing from it, so they link if each meets its half of the required overlap.
    """
    entries = _explode_anchors(classes).join(broadcast_if_small(hot_anchors), "anchor")
    entries = entries.select(
        "*", F.inline(F.arrays_zip("tokens", "weights")).alias("token", "weight")
    )
    token_counts = entries.groupBy("anchor", "count", "token", "weight").agg(
        F.count("*").alias("holders")
    )
    core_weight = F.sum("weight").over(Window.partitionBy("anchor")).alias("core")
    core_tokens = checkpoint(
        token_counts.where("2 * holders > count").select("anchor", "token", core_weight)
    )
    overlap_bound = 2 * F.col("held") - F.col("core")
    return checkpoint(
        entries.join(broadcast_if_small(core_tokens), ["anchor", "token"])
        .groupBy("set_id", "copies", "n_shingles", "anchor", "count", "core")
        .agg(F.sum("weight").alias("held"))
        .where(
            _meets_threshold(
                overlap_bound, 2 * F.col("n_shingles") - overlap_bound, threshold
            )
        )
        .groupBy("set_id", "copies")
        .agg(F.max_by("anchor", F.struct("count", "anchor")).alias("clique"))
    )


def _plan_slices(classes: DataFrame, layout: JoinPartitioning) -> DataFrame:
    """For each anchor needing comparisons, return its largest clique (``main``) and slice counts for it and the rest."""
    # This many slices yield enough slice pairs to use every shuffle partition.
    target_slices = math.isqrt(2 * get_shuffle_partitions(classes.sparkSession))

    def count_slices(num_sets: Column, num_tokens: Column) -> Column:
        min_slices = F.greatest(
            num_sets / layout.sets_per_slice, num_tokens / layout.tokens_per_slice
        )
        return F.least(
            num_sets,
            F.ceil(
                F.greatest(
                    min_slices, F.least(num_sets / _SMALL_SLICE, F.lit(target_slices))
                )
            ),
        )

    size_aggs = F.count("*").alias("sets"), F.sum(F.size("tokens")).alias("tokens")
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("sets", "tokens", "clique"))
    ).alias("largest")
    anchors = _explode_anchors(classes).groupBy("anchor", "clique").agg(*size_aggs)
    anchors = anchors.groupBy("anchor").agg(
        F.sum("sets").alias("sets"), F.sum("tokens").alias("tokens"), largest_clique
    )
    main_sets = F.zeroifnull("largest.sets")
    main_tokens = F.zeroifnull("largest.tokens")
    return anchors.where(F.col("sets") > F.greatest(main_sets, F.lit(1))).select(
        "anchor",
        F.col("largest.clique").alias("main"),
        count_slices(main_sets, main_tokens).alias("main_slices"),
        count_slices(F.col("sets") - main_sets, F.col("tokens") - main_tokens).alias(
            "other_slices"
        ),
    )


def _join_slices(
    classes: DataFrame, threshold: Fraction, layout: JoinPartitioning
) -> DataFrame:
    """Find links between sets that share no clique. Main clique slices come last and are never paired together."""

    def join_slice_pair(key: tuple, sets: pa.Table) -> pa.Table:
        anchor, low, high = (part.as_py() for part in key)
        return _link(sets.sort_by("set_id"), anchor, low, high, threshold)

    is_main = F.col("clique") == F.col("main")
    set_hash = F.xxhash64("set_id")
    main_slices = F.col("main_slices")
    other_slices = F.col("other_slices")
    return (
        _explode_anchors(classes)
        .join(broadcast_if_small(checkpoint(_plan_slices(classes, layout))), "anchor")
        .withColumn(
            "slice",
            F.when(is_main, other_slices + F.pmod(set_hash, main_slices)).otherwise(
                F.pmod(set_hash, other_slices)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    other_slices + F.when(is_main, 0).otherwise(main_slices) - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .groupBy("anchor", "low", "high")
        .applyInArrow(join_slice_pair, "set_id long, links long, root long")
    )


def _link(
    sets: pa.Table, anchor: int, low: int, high: int, threshold: Fraction
) -> pa.Table:
    """Join slice ``low`` with slice ``high``. ``sets`` must be sorted by id."""
    ids, copies, slices = (
        sets[name].to_numpy() for name in ("set_id", "copies", "slice")
    )
    build_rows = np.flatnonzero(slices == low)
    probe_rows = np.flatnonzero(slices == high)
    cliques = sets["clique"].fill_null(0).to_numpy()
    in_clique = sets["clique"].is_valid().to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    def to_ordered_sets(rows: np.ndarray) -> OrderedSets:
        subset = sets.take(rows)
        tokens, weights, anchors = (
            subset[name].combine_chunks() for name in ("tokens", "weights", "anchors")
        )
        return OrderedSets(
            subset["n_shingles"].to_numpy(),
            tokens.offsets.to_numpy(),
            tokens.values.to_numpy(),
            weights.values.to_numpy(),
            anchors.values.to_numpy() == anchor,
        )

    if len(build_rows) and len(probe_rows):
        build_sets = to_ordered_sets(build_rows)
        for row, matches in find_similar_sets(
            build_sets,
            build_sets if low == high else to_ordered_sets(probe_rows),
            threshold,
        ):
            row = build_rows[row]
            matches = probe_rows[matches]
            if low == high:
                matches = matches[matches > row]
            if in_clique[row]:
                matches = matches[
                    ~in_clique[matches] | (cliques[matches] != cliques[row])
                ]
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    has_links = link_counts > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "links": link_counts[has_links],
            "root": ids[roots[has_links]],
        }
    )
