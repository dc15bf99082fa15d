"""Pre- and post-load data quality checks. Parquet does not enforce keys, so violations are counted instead."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import BATCH_KEY, LOAN_KEY
from lienbook.functions.months import month_number
from lienbook.operators.history import REPORT_ORDER
from lienbook.operators.skew import HotKeys, PrecedingMax, Lag
from lienbook.session import union_by_name


def key_violations(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> DataFrame:
    """Return a single row of key violation counts for a table.

    Rows with a null key column are counted separately and never conflict. A duplicate key *conflicts* if its rows
    differ in any column but ``record_id``. Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    # xxhash64 skips nulls, so without the null flags (null, 1) would collide with (1, null).
    hash_inputs = [
        f"`{column}`, `{column}` IS NULL"
        for column in df.columns
        if column != "record_id"
    ]
    per_key = (
        df.selectExpr(*key_cols, f"xxhash64({', '.join(hash_inputs)}) AS content")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(content) != max(content) AS differs"),
        )
        .withColumn(
            "keyed",
            F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key_cols)),
        )
    )
    return per_key.selectExpr(
        f"'{table_name}' AS table_name",
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(copies) FILTER (WHERE NOT keyed)) AS null_key_rows",
        "count_if(keyed AND copies > 1) AS repeated_keys",
        "zeroifnull(sum(copies - 1) FILTER (WHERE keyed)) AS surplus_rows",
        "count_if(keyed AND differs) AS conflicting_keys",
    )


def constraint_violations(
    tables: Mapping[str, DataFrame], table_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run :func:`key_violations` for each table in ``table_keys`` and union the results."""
    return union_by_name(
        key_violations(tables[name], key_cols, name)
        for name, key_cols in table_keys.items()
    )


def history_coverage_audit(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Count, per batch, the records that a load would silently drop or miss.

    Loans without history and gaps within a history are attributed to the loan's batch. Orphan rows, duplicate rows
    for a month and late rows (those that arrived after a later month) are attributed to the history row's batch.
    """
    per_loan = _count_history_anomalies(history).join(
        loans.selectExpr(*LOAN_KEY, "batch AS loan_batch"), LOAN_KEY, "full"
    )
    totals = per_loan.groupBy(*BATCH_KEY, "loan_batch").agg(
        F.expr("count_if(history_rows IS NULL OR holds_first_row) AS loans"),
        F.expr("count_if(history_rows IS NULL) AS loans_without_history"),
        F.expr("sum(history_rows) FILTER (WHERE loan_batch IS NULL) AS orphan_rows"),
        *[
            F.sum(name).alias(name)
            for name in ("missing_months", "history_rows", "repeated_rows", "late_rows")
        ],
    )
    # Emit each row twice to attribute loan metrics to the loan's batch and row metrics to the history rows' batch.
    attributed = totals.selectExpr(
        "*", "stack(2, loan_batch, true, batch, false) AS (credited_batch, for_loans)"
    )
    loan_metrics = ["loans", "loans_without_history", "missing_months"]
    row_metrics = ["history_rows", "orphan_rows", "repeated_rows", "late_rows"]
    return (
        attributed.where("credited_batch IS NOT NULL")
        .groupBy("agency_id", F.expr("credited_batch AS batch"))
        .agg(
            *[
                F.expr(f"zeroifnull(sum({name}) FILTER (WHERE for_loans)) AS {name}")
                for name in loan_metrics
            ],
            *[
                F.expr(
                    f"zeroifnull(sum({name}) FILTER (WHERE NOT for_loans)) AS {name}"
                )
                for name in row_metrics
            ],
        )
    )


def _count_history_anomalies(history: DataFrame) -> DataFrame:
    """Count rows, duplicates, late rows and gaps per loan and batch. All steps share one shuffle by loan."""
    rows = history.select(*LOAN_KEY, "batch", *REPORT_ORDER)
    reports = (
        HotKeys.find(rows, LOAN_KEY)
        .in_bounded_tasks("loan_sequence_number")
        .split(rows)
        .look_back(["record_id"], latest_so_far=PrecedingMax(F.col("date")))
        .look_back(REPORT_ORDER, prior=Lag(F.struct("date")))
        .frame()
    )
    gap_months = F.greatest(
        month_number("date") - month_number("prior.date") - 1, F.lit(0)
    )
    return reports.groupBy(*LOAN_KEY, "batch").agg(
        F.expr("count(*) AS history_rows"),
        F.expr(
            "count_if(date = prior.date) + greatest(count_if(date IS NULL) - 1, 0) AS repeated_rows"
        ),
        F.expr("count_if(date < latest_so_far) AS late_rows"),
        F.sum(gap_months).alias("missing_months"),
        F.expr("bool_or(prior.date IS NULL) AS holds_first_row"),
    )
