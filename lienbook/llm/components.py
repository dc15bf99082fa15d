"""Compute connected components of a document id graph using iterative joins."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lienbook.operators.skew import broadcast_if_small
from lienbook.storage.scratch import materialize_to_scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (the smallest node id).

    ``edges_df`` has two id columns and is undirected; duplicates, self-loops and nulls are ignored. Each iteration
    links a node's other smaller neighbours to its smallest one, then redirects every edge to the smallest neighbour of
    its lower endpoint (pointer jumping). Paths halve until every component is a star. No step collects adjacency lists.
    """
    src, dst = edges_df.columns
    edges_df = edges_df.where(F.col(src) != F.col(dst))
    edges_df = materialize_to_scratch(
        edges_df.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
        ),
        "edges",
    )
    while True:
        parents_df = materialize_to_scratch(
            edges_df.groupBy("node").agg(F.min("lower").alias("component")), "parents"
        )
        lookup_df = broadcast_if_small(parents_df)
        relinked_df = edges_df.join(lookup_df, "node").select(
            F.when(F.col("lower") == F.col("component"), F.col("node"))
            .otherwise(F.col("lower"))
            .alias("upper"),
            (F.col("lower") != F.col("component")).alias("moved"),
            F.col("component").alias("node"),
        )
        changes = Observation()
        compressed_df = (
            relinked_df.join(lookup_df, "node", "left")
            .groupBy(F.col("upper"), F.coalesce("component", "node").alias("lower"))
            .agg(
                F.bool_or(F.col("moved") | F.col("component").isNotNull()).alias(
                    "moved"
                )
            )
            .observe(changes, F.count_if("moved").alias("count"))
        )
        edges_df = materialize_to_scratch(
            compressed_df.select(F.col("upper").alias("node"), "lower"), "edges"
        )
        if not changes.get["count"]:
            return parents_df
