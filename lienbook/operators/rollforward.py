"""Reconcile outstanding balances month over month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import total
from lienbook.operators.history import LIQUIDATION_CODES, PREPAID_CODE, REPORT_ORDER
from lienbook.operators.skew import SkewAwareRows


def balance_rollforward(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the opening balance, six balance movements and closing balance by agency and month.

    A loan is added at its original balance in its first reported month, and its first parseable zero-balance code
    removes the remaining balance. The prior balance is carried forward over null balances and missing months. Only
    the latest report for each loan and month is used.
    """
    code = F.col("zero_balance_code")
    prior_balance = F.coalesce("last_balance", "original_upb", F.lit(0))
    balance_change = F.when(code.isNull(), F.col("current_upb") - prior_balance)
    movements = {
        "added": F.when(F.col("is_first"), prior_balance),
        "increased": F.when(balance_change > 0, balance_change),
        "repaid": F.when(balance_change < 0, -balance_change),
        "paid_off": F.when(code == PREPAID_CODE, prior_balance),
        "liquidated": F.when(code.isin(*LIQUIDATION_CODES), prior_balance),
        "other_removed": F.when(
            ~code.isin(PREPAID_CODE, *LIQUIDATION_CODES), prior_balance
        ),
    }
    monthly_totals = (
        _months_on_book(history)
        .join(loans.select(*LOAN_KEY, "original_upb").hint("merge"), LOAN_KEY)
        .groupBy("agency_id", "month")
        .agg(*[total(amount).alias(name) for name, amount in movements.items()])
    )
    net_change = F.expr(
        "added + increased - repaid - paid_off - liquidated - other_removed"
    )
    closing = (
        F.sum(net_change)
        .over(Window.partitionBy("agency_id").orderBy("month"))
        .cast("decimal(24,2)")
    )
    opening = (closing - net_change).cast("decimal(24,2)")
    return monthly_totals.select(
        "agency_id",
        "month",
        opening.alias("opening_balance"),
        *movements,
        closing.alias("closing_balance")
    )


def _months_on_book(history: DataFrame) -> DataFrame:
    """Return each loan's months through termination, with the previous non-null balance as ``last_balance``.

    Deduplicating first limits each window to one row per calendar month. Both steps share one shuffle and one sort.
    """
    month = F.trunc("date", "month").alias("month")
    sort_key = F.struct(*REPORT_ORDER).alias("place")
    reports = history.select(
        *LOAN_KEY, month, sort_key, "current_upb", "zero_balance_code"
    )
    preceding_window = (
        Window.partitionBy(*LOAN_KEY)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_cols = {
        "is_first": F.count("*").over(preceding_window) == 0,
        "has_ended": F.count("zero_balance_code").over(preceding_window) > 0,
        "last_balance": F.last("current_upb", ignorenulls=True).over(preceding_window),
    }
    latest_reports = (
        SkewAwareRows.split(reports, LOAN_KEY).last_per("month", "place").frame()
    )
    return latest_reports.withColumns(window_cols).where("NOT has_ended")
