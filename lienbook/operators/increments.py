"""Merge an increment with the stored history it can affect, without scanning or shuffling the full table."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.operators.filing import BalancedFilePartitioner
from lienbook.operators.skew import BLOOM_KEYS, HotKeys, bloom_filter_by_keys
from lienbook.session import run_concurrently
from lienbook.storage.incremental import IncrementalTable


def aggregate_and_partition_by_year(
    incoming: DataFrame,
    stored: DataFrame,
    date_col: str,
    group_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate incoming and stored rows and partition the result by the year of ``date_col`` in a single shuffle.

    ``group_cols`` must include the loan key and the date. Columns missing from either input are filled with nulls.
    Hot loan keys would skew the task for their file, so they are aggregated separately and go to their own files.
    """
    spark = incoming.sparkSession
    year = F.year(date_col).alias("year")
    hot_loans, year_counts = run_concurrently(
        spark,
        lambda: HotKeys.find(incoming, LOAN_KEY),
        lambda: incoming.groupBy(year).count().collect(),
    )
    split = hot_loans.split(incoming.unionByName(stored, allowMissingColumns=True))
    partitioner = BalancedFilePartitioner(
        spark, {"year": "int"}, {(yr,): count for yr, count in year_counts}
    )
    partitioned = partitioner.deal(partitioner.assign(split.ordinary.select("*", year)))
    non_hot = partitioned.groupBy(*group_cols, "file").agg(*aggregates).drop("file")
    return (
        non_hot
        if split.hot is None
        else non_hot.unionByName(split.hot.groupBy(*group_cols).agg(*aggregates))
    )


def read_stored_rows_in_window(
    table: IncrementalTable, incoming: DataFrame, reach: int = 0
) -> DataFrame:
    """Read a superset of the stored rows within ``reach`` months of an incoming row for the same loan.

    Only the affected months are read. An increment usually contains the latest month for every loan, plus a few
    late-arriving rows across many older months. Each month is Bloom-filtered to the incoming loans during the scan.
    The months with the most incoming rows are read in full if they exceed the filter's capacity, as are months with
    no more stored rows than incoming rows. ``incoming`` is read twice, so it should be materialized.
    """
    if not table.increments():
        return table.read()
    month = F.trunc(table.date, "month")
    window_months = F.explode(
        F.array(*[F.add_months(month, i) for i in range(-reach, reach + 1)])
    ).alias(table.date)
    # Safe to collect: there are only a few rows per calendar month.
    incoming_counts = Counter()
    for month_start, count in (
        incoming.groupBy(table.date).count().select(window_months, "count").collect()
    ):
        incoming_counts[month_start] += count

    stored_counts = table.rows_per_month(incoming_counts)
    capacity = BLOOM_KEYS
    filtered_months = []
    full_scan_months = []
    for month_start in sorted(stored_counts, key=incoming_counts.get):
        if (
            incoming_counts[month_start] < stored_counts[month_start]
            and incoming_counts[month_start] <= capacity
        ):
            capacity -= incoming_counts[month_start]
            filtered_months.append(month_start)
        else:
            full_scan_months.append(month_start)
    if not filtered_months:
        return table.read(full_scan_months)
    filter_keys = incoming.select(*LOAN_KEY, window_months).where(
        month.isin(filtered_months)
    )
    filtered_rows = table.read(
        filtered_months,
        lambda df: bloom_filter_by_keys(df, filter_keys, [*LOAN_KEY, month]),
    )
    return (
        filtered_rows.unionByName(table.read(full_scan_months))
        if full_scan_months
        else filtered_rows
    )
