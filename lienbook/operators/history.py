"""Derive loan outcomes, month-over-month changes and terminations from the monthly history.

The input is normalised history. A loan's rows are ordered by month, with ties broken by arrival order.
``key`` is the join key between history rows and loans.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import FREDDIE, LOAN_KEY
from lienbook.operators.skew import HotKeys, SkewAwareRows, Lag, PrecedingSum
from lienbook.storage.schemas import TERMINATION_DETAILS

MonthRange = tuple[datetime.date, datetime.date]

REPORT_ORDER = ["date", "record_id"]

# Zero-balance codes for payoff (early or at maturity) and for liquidation (auction, short sale, REO disposition or
# note sale).
PREPAID_CODE = 1
LIQUIDATION_CODES = (2, 3, 9, 15)

MONTHLY_FIELDS = [
    "current_upb",
    "dq_status",
    "loan_age",
    "rmm",
    "repurchase_flag",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_date",
    "current_interest_rate",
]


def first_event_aggregates() -> list[Column]:
    """Return aggregate expressions for a loan's first default and first termination.

    A later cure does not undo a default, and a second termination does not replace the first.
    """
    termination_sort_key = F.when(F.col("marks_end"), F.struct(*REPORT_ORDER))
    first_termination = F.min_by(
        F.struct("zero_balance_code", "zero_balance_date"), termination_sort_key
    )
    return [
        F.expr("min(if(marks_default, date, NULL)) AS first_serious_dq_date"),
        first_termination["zero_balance_code"].alias("final_zero_balance_code"),
        first_termination["zero_balance_date"].alias("final_zero_balance_date"),
    ]


def loan_events(history: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return the first default and termination of each loan with either. Other rows are filtered out at the scan."""
    return (
        history.where("marks_default OR marks_end")
        .groupBy(*key)
        .agg(*first_event_aggregates())
    )


def condensed_history(history: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Pre-aggregate the history in a single scan to the few rows per loan that :func:`loan_summaries` needs.

    Rows are grouped by loan, MSA, servicer, default flag and termination. ``reports`` counts a group's rows and
    ``unkeyed`` those with a null key column. ``date`` and ``record_id`` come from the group's first row, and
    ``last_place`` is the sort key of its last row.
    """
    termination_cols = {
        name: F.when(F.col("marks_end"), F.col(name))
        for name in ("zero_balance_code", "zero_balance_date")
    }
    group_cols = [
        "msa",
        "servicer_name",
        "marks_default",
        "marks_end",
        *termination_cols,
    ]
    null_key_count = F.expr(
        "count_if(loan_sequence_number IS NULL OR date IS NULL OR record_id IS NULL) AS unkeyed"
    )
    return _aggregate_first_and_last(
        history.withColumns(termination_cols),
        [*key, *group_cols],
        F.expr("count(*) AS reports"),
        null_key_count,
    )


def loan_summaries(condensed: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Compute :func:`loan_events`, :func:`latest_msa` and :func:`original_servicer` together from condensed history."""
    return condensed.groupBy(*key).agg(
        *first_event_aggregates(),
        _latest_msa_aggregate(),
        _original_servicer_aggregate(),
    )


def latest_msa(history: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return the latest non-null MSA for each loan."""
    return (
        _aggregate_first_and_last(history.where("msa IS NOT NULL"), [*key, "msa"])
        .groupBy(*key)
        .agg(_latest_msa_aggregate())
    )


def original_servicer(history: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return the earliest non-null servicer for each loan."""
    return (
        history.where("servicer_name IS NOT NULL")
        .groupBy(*key)
        .agg(_original_servicer_aggregate())
    )


def _latest_msa_aggregate() -> Column:
    return F.expr("max_by(msa, if(msa IS NULL, NULL, last_place)) AS latest_msa")


def _original_servicer_aggregate() -> Column:
    servicer_sort_key = F.when(F.isnotnull("servicer_name"), F.struct(*REPORT_ORDER))
    return F.min_by("servicer_name", servicer_sort_key).alias("original_servicer")


def _aggregate_first_and_last(
    history: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``date`` and ``record_id`` of each group's first row, and its last row's sort key, ``last_place``.

    Taking the min or max of a struct would force a sort aggregate. To allow a hash aggregate, the date and the low
    bits of the record id are packed into one integer. The high bits, which rarely differ, are added to the grouping
    key, so the ordering is exact for any id. A group whose ids differ in the high bits produces multiple rows.
    """
    low_bits, mask = 40, 2**40 - 1
    packed = f"shiftleft(bigint(unix_date(date)), {low_bits}) + (record_id & {mask})"
    bounds = history.groupBy(
        *group_cols, F.expr(f"shiftright(record_id, {low_bits}) AS high_bits")
    ).agg(
        F.expr(f"min({packed}) AS earliest"),
        F.expr(f"max({packed}) AS latest"),
        *extra_aggs,
    )
    unpacked = {
        "date": F.expr(f"date_from_unix_date(int(shiftright(earliest, {low_bits})))"),
        "record_id": F.expr(f"shiftleft(high_bits, {low_bits}) + (earliest & {mask})"),
        "last_place": F.expr(
            f"struct(shiftright(latest, {low_bits}) AS day, high_bits, latest)"
        ),
    }
    return bounds.withColumns(unpacked).drop("high_bits", "earliest", "latest")


def monthly_observations(
    history: DataFrame,
    loans: DataFrame,
    hot_keys: HotKeys | None = None,
    month_range: MonthRange | None = None,
) -> DataFrame:
    """Join history rows to their loans and add the previous month's balance and delinquency status.

    The previous values come from the preceding row only if it is exactly one month older, so they are null in a
    loan's first month, after a gap and on duplicate reports for a month. Rows with no matching loan are dropped. The
    window and the join share one shuffle and one sort.

    ``hot_keys`` holds the history's precomputed hot keys and also supplies the join key. Spark cannot push a date
    filter below a window, so ``month_range`` is applied here: only that range and the preceding month are shuffled.
    """
    hot_keys = hot_keys or HotKeys.find(history, LOAN_KEY)
    encoded = _encode_for_shuffle(history, hot_keys.keys)
    if month_range:
        encoded = encoded.where(
            f"date BETWEEN add_months(DATE '{month_range[0]}', -1) AND DATE '{month_range[1]}'"
        )
    observations = _decode_after_shuffle(
        with_prior_row(hot_keys.split(encoded)).join(loans).frame()
    )
    if month_range:
        observations = observations.where(f"date >= DATE '{month_range[0]}'")
    return observations.withColumns(
        {**previous_month_columns(), "current_upb": imputed_balance()}
    ).drop("prior")


def monthly_reports(
    history: DataFrame,
    loans: DataFrame,
    hot_keys: HotKeys | None = None,
    *,
    repeats: bool = True,
) -> DataFrame:
    """Join history rows to their loans and add ``current_weight``, without previous-month values.

    With ``repeats=False``, deduplicate to the latest report for each loan and month.
    """
    hot_keys = hot_keys or HotKeys.find(history, LOAN_KEY)
    rows = hot_keys.split(_encode_for_shuffle(history, hot_keys.keys))
    reports = _decode_after_shuffle(
        (rows if repeats else rows.last_per(*REPORT_ORDER)).join(loans).frame()
    )
    return reports.withColumns(
        {"current_upb": imputed_balance(), "current_weight": _weight("current_upb")}
    )


def _encode_for_shuffle(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the monthly fields, encoding loan age and remaining months as the loan's start and maturity months.

    These values stay constant from month to month, so they compress well and reduce the shuffle size.
    """
    month = _report_month()
    encoded_cols = {"loan_age": month - F.col("loan_age"), "rmm": month + F.col("rmm")}
    return history.select(*key, *REPORT_ORDER, *MONTHLY_FIELDS).withColumns(
        encoded_cols
    )


def _decode_after_shuffle(df: DataFrame) -> DataFrame:
    """Reverse :func:`_encode_for_shuffle`. The round trip is lossless for all values."""
    month = _report_month()
    decoded_cols = {"loan_age": month - F.col("loan_age"), "rmm": F.col("rmm") - month}
    return df.withColumns(
        {name: column.cast("int") for name, column in decoded_cols.items()}
    )


def _report_month() -> Column:
    """Compute months since 1970 using 487 days per 16 months, which is much cheaper than calendar arithmetic."""
    return F.expr("(coalesce(unix_date(date), 0) + 15L) * 16 DIV 487")


def with_prior_row(rows: SkewAwareRows, *extra_cols: str) -> SkewAwareRows:
    """Add a ``prior`` struct with the date, balance, status and any ``extra_cols`` of the loan's preceding row."""
    return rows.look_back(
        REPORT_ORDER,
        prior=Lag(F.struct("date", "current_upb", "dq_status", *extra_cols)),
    )


def previous_month_columns() -> dict[str, Column]:
    """Return the previous balance and status from ``prior``, or nulls unless that row is exactly one month older."""
    is_adjacent = "prior.date = add_months(date, -1)"
    return {
        "previous_upb": F.expr(f"if({is_adjacent}, prior.current_upb, NULL)"),
        "previous_dq_status": F.expr(f"if({is_adjacent}, prior.dq_status, NULL)"),
    }


def imputed_balance() -> Column:
    """Return ``current_upb``, falling back to the original balance where Freddie withholds it."""
    return F.expr(
        f"if(agency_id = {FREDDIE.id}, coalesce(current_upb, original_upb), current_upb)"
    )


def with_weights(observations: DataFrame) -> DataFrame:
    """Add the panel weights: the current and previous month's balances, or the original balance where null."""
    weights = {
        "current_weight": _weight("current_upb"),
        "previous_weight": _weight("previous_upb"),
    }
    return observations.withColumns(weights)


def _weight(balance_col: str) -> Column:
    return F.nvl(balance_col, "original_upb")


def termination_rows(history: DataFrame, key: Sequence[str] = LOAN_KEY) -> DataFrame:
    """Return rows that have a zero-balance code, with both agencies' cost and recovery columns (null if absent)."""
    existing_cols = set(history.columns)
    detail_exprs = [
        name if name in existing_cols else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in TERMINATION_DETAILS.items()
    ]
    return history.where("marks_end").selectExpr(*key, *REPORT_ORDER, *detail_exprs)


def terminations(
    history: DataFrame, loans: DataFrame, key: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Join termination rows to their loans and add a 1-based ``event_number`` within each loan."""
    rows = SkewAwareRows.split(termination_rows(history, key), key)
    numbered = (
        rows.look_back(REPORT_ORDER, event_number=PrecedingSum(F.lit(1)))
        .join(loans)
        .frame()
    )
    return numbered.withColumn("event_number", F.expr("int(event_number + 1)"))
