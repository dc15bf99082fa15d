"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienbook.operators.skew import broadcast_if_small
from lienbook.storage.scratch import materialize_to_scratch

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so that an operator can pass them through without name collisions."""
    return F.struct(*[df["`" + name.replace("`", "``") + "`"] for name in df.columns])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, num_items: int, items_per_bucket: int) -> int:
    """Return a hash bucket count that keeps each bucket small enough for one task and every shuffle partition busy."""
    return max(2 * get_shuffle_partitions(spark), -(-num_items // items_per_bucket))


def split_by_id(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by a null-safe join to the materialised, single-column ``ids_df``."""
    [id_col] = ids_df.columns
    lookup_df = broadcast_if_small(ids_df.select(F.col(id_col).alias("listed_id")))
    join_condition = df[id_col].eqNullSafe(lookup_df["listed_id"])
    return df.join(lookup_df, join_condition, "left_semi"), df.join(
        lookup_df, join_condition, "left_anti"
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression, ordered by ``order_by``. The first row gets 0.

    Rows are range-partitioned and materialised. Each partition is summed locally and then offset by the totals of the
    preceding partitions, so no task processes more than one range regardless of data skew.
    """
    num_ranges = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are resampled on each evaluation, so materialise the result before reading it twice.
    ranged_df = materialize_to_scratch(
        df.repartitionByRange(num_ranges, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )

    totals_df = ranged_df.groupBy("_range").agg(
        *[F.sum(col).alias(name) for name, col in value_cols.items()]
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = F.struct(
        *[
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in value_cols
        ]
    )
    offsets_df = F.broadcast(totals_df.select("_range", offsets.alias("_carried")))

    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col("_carried")[name] + F.zeroifnull(F.sum(col).over(preceding_rows))
        for name, col in value_cols.items()
    }
    partitioned_df = ranged_df.repartitionById(num_ranges, "_range")
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(prefix_sums)
        .drop("_range", "_carried")
    )
