"""Skew-aware window functions and joins.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. A window, however, sends all
rows of a key to one task, as does a join that reuses the window's shuffle. A real loan has a few hundred rows, but a
placeholder loan number or a repeatedly delivered file can have billions. :class:`SkewAwareRows` detects these hot keys
and distributes their rows across many tasks. Every row is processed on either path, and the results are the same.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lienbook.storage.scratch import checkpoint

# Approximate row count at which a key is considered hot. The session setting overrides the default.
HOT_KEY_ROWS_SETTING = "spark.lienbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Only the largest keys are split. Any other key then holds less than 1/10,000 of the rows and is treated as non-hot.
MAX_HOT_KEYS = 10_000

# Approximate maximum rows per task for shuffles sized by row count. The session setting overrides the default.
TASK_ROWS_SETTING = "spark.lienbook.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

BROADCAST_BYTES = 64 * 2**20

# Maximum number of 64-bit cells in a Bloom filter. At BLOOM_KEYS keys, the false positive rate is 3%.
_BLOOM_CELLS = 2**21
BLOOM_KEYS = 8 * _BLOOM_CELLS

# Expected number of sampled rows for a key at the hot threshold; enough to estimate its size within about 10%.
_HOT_KEY_SAMPLE_HITS = 100

# A partitioning function that co-locates rows with the same key.
Partitioner = Callable[[DataFrame], DataFrame]


def _default_partitioner(rows: DataFrame) -> DataFrame:
    return rows


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count for ``rows`` rows, rounded up to a multiple of the cores, or ``None`` if one suffices."""
    required_tasks = rows / int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if its estimated size fits; larger tables are shuffled."""
    string_size_exprs = [
        f"zeroifnull(octet_length(`{name}`))"
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join([str(16 * len(lookup_df.columns)), *string_size_exprs])
    [(size_bytes,)] = lookup_df.selectExpr(
        f"zeroifnull(sum({row_size_expr}))"
    ).collect()
    return F.broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``, plus some false positives, without shuffling ``rows``.

    The keys are hashed into a Bloom filter, which is broadcast as a table of bounded size. More keys raise the false
    positive rate but never drop a match, so a subsequent exact join gives the same result with a much smaller shuffle.
    """
    key_hash = F.xxhash64(*keys)
    cell_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_CELLS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(3)
    ]
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
    return rows.join(
        F.broadcast(bloom_df),
        (cell_index == F.col("_cell")) & all_bits_set,
        "left_semi",
    )


@dataclass(frozen=True)
class LookbackAggregate(ABC):
    """An aggregate over preceding rows that can be computed per slice and then merged across slices."""

    value: Column

    @abstractmethod
    def over(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over the preceding rows of ``window``."""

    @abstractmethod
    def summarize(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, to be carried forward to later slices."""

    @abstractmethod
    def chain(self, previous_slices: Column, current_slice: Column) -> Column:
        """Merge the aggregate of previous slices with that of the preceding rows in the current slice."""


class Lag(LookbackAggregate):
    """The previous row's value, or null for the first row. Wrap nullable values in a struct."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    def summarize(self, order_by: Sequence[str]) -> Column:
        return F.max_by(self.value, F.struct(*order_by))

    def chain(self, previous_slices: Column, current_slice: Column) -> Column:
        return F.coalesce(current_slice, previous_slices)


class PrecedingSum(LookbackAggregate):
    """The sum over all preceding rows, or 0 for the first row."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def summarize(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def chain(self, previous_slices: Column, current_slice: Column) -> Column:
        return previous_slices + current_slice


class PrecedingMax(LookbackAggregate):
    """The maximum over all preceding rows, or null for the first row."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summarize(self, order_by: Sequence[str]) -> Column:
        return F.max(self.value)

    def chain(self, previous_slices: Column, current_slice: Column) -> Column:
        return F.greatest(previous_slices, current_slice)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``keys`` columns. ``is_hot`` is a predicate for them, or ``None`` if there are none."""

    keys: Sequence[str]
    is_hot: Column | None
    ordinary_rows: int = 0
    deal: Partitioner = _default_partitioner

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling the key columns. Runs eagerly, so ``rows`` should be cheap to read.

        If ``keys`` is empty, all rows form a single group.
        """
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / _get_hot_key_threshold(rows))
        return cls.of_counts(
            rows.select(*keys).sample(fraction=fraction, seed=0),
            keys,
            F.lit(1 / fraction),
        )

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], rows: Column
    ) -> HotKeys:
        """Detect hot keys in a table where ``rows`` is the row count that each record represents. Runs eagerly."""
        # Hash collisions are harmless: the colliding keys just take the same path.
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        key_sizes_df = counts_df.groupBy(key_hash.alias("key")).agg(
            F.sum(rows).alias("size")
        )
        # Aggregate all non-hot keys into one row with a null key, which sorts first.
        key_if_hot = F.when(
            F.col("size") >= _get_hot_key_threshold(counts_df), F.col("key")
        )
        totals_df = key_sizes_df.groupBy(key_if_hot.alias("key")).agg(
            F.sum("size").alias("size")
        )
        size_by_hash = dict(
            totals_df.orderBy(F.isnotnull("key"), F.desc("size")).take(MAX_HOT_KEYS + 1)
        )
        non_hot_row_count = int(size_by_hash.pop(None, None) or 0)
        return cls(
            keys,
            key_hash.isin(list(size_by_hash)[:MAX_HOT_KEYS]) if size_by_hash else None,
            non_hot_row_count,
        )

    def in_bounded_tasks(self, *partition_cols: str) -> HotKeys:
        """Partition non-hot keys by a subset of the key columns, deriving the partition count from their row count.

        Spark sizes tasks by compressed bytes, and narrow rows compress so well that a task gets more than it can sort.
        """

        def repartition_by_row_count(rows: DataFrame) -> DataFrame:
            num_partitions = task_count(rows.sparkSession, self.ordinary_rows)
            return (
                rows.repartition(num_partitions, *partition_cols)
                if num_partitions
                else rows
            )

        return replace(self, deal=repartition_by_row_count)

    def within(self, group_col: str, partitioner: Partitioner | None = None) -> HotKeys:
        """Partition non-hot keys by a coarser column that the key determines, so later steps can reuse the shuffle."""
        return replace(
            self,
            keys=[*self.keys, group_col],
            deal=partitioner or (lambda rows: rows.repartition(group_col)),
        )

    def split(self, rows: DataFrame) -> SkewAwareRows:
        """Split ``rows`` into hot and non-hot keys. ``rows`` may be any subset or projection of the profiled table."""
        non_hot_df, hot_df = (
            (rows, None)
            if self.is_hot is None
            else (rows.where(~self.is_hot), rows.where(self.is_hot))
        )
        return SkewAwareRows(self.keys, non_hot_df, hot_df, self.is_hot, self.deal)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


@dataclass(frozen=True)
class SkewAwareRows:
    """Rows split into hot and non-hot (``ordinary``) keys for per-key processing.

    Non-hot keys are shuffled once, and windows and joins reuse that shuffle. Without hot keys, that is the whole plan.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None
    deal: Partitioner = _default_partitioner
    is_dealt: bool = False

    @staticmethod
    def split(rows: DataFrame, keys: Sequence[str]) -> SkewAwareRows:
        """Detect hot keys in ``rows`` and separate them from the rest."""
        return HotKeys.find(rows, keys).split(rows)

    def look_back(
        self, order_by: Sequence[str], **aggregates: LookbackAggregate
    ) -> SkewAwareRows:
        """Add one column per aggregate, computed over the key's preceding rows in ascending ``order_by`` order."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        columns = {
            name: agg.over(agg.value, window) for name, agg in aggregates.items()
        }
        hot_df = (
            None
            if self.hot is None
            else _compute_sliced_lookbacks(self.hot, self.keys, order_by, aggregates)
        )
        return replace(
            self, ordinary=self._dealt().withColumns(columns), hot=hot_df, is_dealt=True
        )

    def last_per(self, group_col: str, order_by: str) -> SkewAwareRows:
        """Deduplicate by key and ``group_col``, keeping the row with the highest ``order_by`` value.

        ``group_col`` must be non-null and low-cardinality, like a month, so that aggregating removes the skew.
        """
        df = self._dealt()
        if self.hot is not None:
            latest_row = F.max_by(F.struct(*df.columns), order_by).alias("_last")
            deduped_hot_df = (
                self.hot.groupBy(*self.keys, group_col)
                .agg(latest_row)
                .select("_last.*")
            )
            df = self.deal(self.ordinary.unionByName(deduped_hot_df))
        next_group = F.lead(group_col).over(
            Window.partitionBy(*self.keys).orderBy(group_col, order_by)
        )
        deduped_df = df.withColumn("_next", next_group).where(
            f"_next IS DISTINCT FROM {group_col}"
        )
        return SkewAwareRows(
            self.keys, deduped_df.drop("_next"), deal=self.deal, is_dealt=True
        )

    def join(self, right_df: DataFrame, how: str = "inner") -> SkewAwareRows:
        """Perform an inner, left or semi join with ``right_df``, which must have at most one row per key.

        ``right_df`` grows with the data, so non-hot keys use a sort-merge join. Its rows for hot keys, at most
        ``MAX_HOT_KEYS``, are broadcast to avoid shuffling the hot rows.
        """
        join_keys = list(self.keys)
        hot_df = (
            None
            if self.hot is None
            else self.hot.join(F.broadcast(right_df.where(self.is_hot)), join_keys, how)
        )
        non_hot_df = self._dealt().join(
            self.deal(right_df).hint("merge"), join_keys, how
        )
        return replace(self, ordinary=non_hot_df, hot=hot_df, is_dealt=True)

    def frame(self) -> DataFrame:
        """Union the hot and non-hot rows into a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _dealt(self) -> DataFrame:
        return self.ordinary if self.is_dealt else self.deal(self.ordinary)


def _compute_sliced_lookbacks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, LookbackAggregate],
) -> DataFrame:
    """Range-partition each key's rows into even slices, window each slice, and merge in earlier slices' aggregates."""
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Wrapping the key in a struct makes the join null-safe and also works when there are no key columns.
    helper_cols = {"_key": F.struct(F.lit(0), *keys), "_slice": F.spark_partition_id()}
    # Range boundaries are resampled on each evaluation, so checkpoint the slices before reading them twice.
    sliced_df = checkpoint(
        rows.repartitionByRange(num_slices, *keys, *order_by).withColumns(helper_cols)
    )

    partials_df = sliced_df.groupBy("_key", "_slice").agg(
        *[agg.summarize(order_by).alias(name) for name, agg in aggregates.items()]
    )
    key_window = Window.partitionBy("_key").orderBy("_slice")
    carryover = F.struct(
        *[
            agg.over(F.col(name), key_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    # There is at most one row per slice plus one per hot key, which bounds the broadcast size.
    carryover_df = F.broadcast(
        partials_df.select("_key", "_slice", carryover.alias("_carried"))
    )

    slice_window = Window.partitionBy("_slice", "_key").orderBy(*order_by)
    merged_cols = {
        name: agg.chain(F.col("_carried")[name], agg.over(agg.value, slice_window))
        for name, agg in aggregates.items()
    }
    partitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    return (
        partitioned_df.join(carryover_df, ["_key", "_slice"])
        .withColumns(merged_cols)
        .drop("_key", "_slice", "_carried")
    )


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number, ascending by ``order_by``. Large inputs use slices; small ones use a single window."""
    numbered = SkewAwareRows.split(checkpoint(rows), []).look_back(
        order_by, **{output_col: PrecedingSum(F.lit(1))}
    )
    return numbered.frame().withColumn(output_col, F.col(output_col) + 1)
