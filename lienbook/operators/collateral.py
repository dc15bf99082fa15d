"""Collateral metrics: current loan-to-value (LTV), negative equity and loss severity on liquidation."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import FANNIE, LOAN_KEY
from lienbook.functions.finance import current_ltv, denoise, ratio, total
from lienbook.operators.history import LIQUIDATION_CODES, REPORT_ORDER, termination_rows
from lienbook.operators.house_prices import with_current_hpi
from lienbook.operators.skew import HotKeys, bloom_filter_by_keys
from lienbook.session import run_concurrently
from lienbook.storage.scratch import checkpoint

# Liquidation cost and recovery columns for each agency. Freddie reports its costs as a single negative total,
# `expenses`.
FANNIE_COSTS = (
    "foreclosure_costs",
    "preservation_and_repair_costs",
    "asset_recovery_costs",
    "miscellaneous_expenses",
    "associated_taxes",
)
FANNIE_RECOVERIES = (
    "net_sale_proceeds",
    "credit_enhancement_proceeds",
    "repurchase_make_whole_proceeds",
    "other_foreclosure_proceeds",
)
FREDDIE_RECOVERIES = ("net_sales_proceeds", "mi_recoveries", "non_mi_recoveries")


def negative_equity_by_state(
    loan_months: DataFrame, hpi_values: DataFrame
) -> DataFrame:
    """Compute the share of outstanding balance with a current LTV above 100, by state and month.

    ``loan_months`` must be the deduplicated panel, so that each loan counts once per month.
    """
    with_ltv = with_current_hpi(loan_months, hpi_values).withColumn(
        "ltv", current_ltv("current_weight")
    )
    is_underwater = denoise("ltv") > 100
    balance = total("current_weight")
    return (
        with_ltv.where("zero_balance_code IS NULL AND ltv IS NOT NULL")
        .groupBy("property_state", "date")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_underwater).alias("underwater_loans"),
            balance.alias("balance"),
            ratio(total(F.when(is_underwater, F.col("current_weight"))), balance).alias(
                "underwater_share"
            ),
            ratio(F.expr("sum(ltv * current_weight)"), balance).alias("current_ltv"),
        )
    )


def approx_current_ltv_quantiles(
    panel: DataFrame, hpi_values: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 of current LTV by vintage and year, with a relative rank error of 1/``accuracy``."""
    with_ltv = with_current_hpi(panel, hpi_values).withColumn(
        "ccltv", current_ltv("previous_weight")
    )
    return (
        with_ltv.where("ccltv IS NOT NULL")
        .groupBy("vintage", F.year("date").alias("report_year"))
        .agg(
            F.count("*").alias("loan_months"),
            F.percentile_approx("ccltv", [0.1, 0.5, 0.9], accuracy).alias("at"),
        )
        .selectExpr(
            "vintage",
            "report_year",
            "loan_months",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )


def outstanding_loans(
    loans: DataFrame,
    history: DataFrame,
    hpi_values: DataFrame,
    date: datetime.date,
    key: Sequence[str] = LOAN_KEY,
) -> DataFrame:
    """Return loans that have not defaulted by ``date`` and whose latest report for that date is not a termination.

    Adds that report's ``balance``, interest rate and remaining months, plus the current LTV ``ccltv``, which is null
    if any input is missing. The date filter is pushed down to the history scan.
    """
    report = F.struct(
        "date", "current_upb", "current_interest_rate", "rmm", "zero_balance_code"
    )
    reports = (
        history.where(F.col("date") == date)
        .groupBy(*key)
        .agg(F.max_by(report, "record_id").alias("last"))
    )
    active = reports.select(*key, "last.*").where("zero_balance_code IS NULL")
    return (
        active.join(loans.hint("merge"), list(key))
        .where("first_serious_dq_date IS NULL OR first_serious_dq_date > date")
        .join(
            hpi_values.where(F.col("date") == date).drop("date"), "hpi_index_id", "left"
        )
        .withColumn("balance", F.nvl("current_upb", "original_upb"))
        .withColumn("ccltv", current_ltv("balance"))
    )


def liquidated_loans(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Return loans whose first termination was a liquidation with known proceeds, with its ``date`` and ``net_loss``.

    Net loss is ``exposure + costs - recoveries``. Exposure is the last positive balance up to the liquidation,
    because Freddie zeroes the balance on the final row. Few loans are liquidated, so a Bloom filter prunes the
    history of the other loans at the scan.
    """
    balances = history.where("current_upb > 0").select(
        *LOAN_KEY, *REPORT_ORDER, "current_upb"
    )
    liquidations, hot_keys = run_concurrently(
        history.sparkSession,
        lambda: checkpoint(_extract_liquidations(history)),
        lambda: HotKeys.find(balances, LOAN_KEY),
    )
    return (
        hot_keys.split(bloom_filter_by_keys(balances, liquidations, LOAN_KEY))
        .join(liquidations)
        .frame()
        .where(F.struct(*REPORT_ORDER) <= F.col("ended_at"))
        .groupBy(*LOAN_KEY, "zero_balance_code", "costs", "recoveries")
        .agg(
            F.max_by("current_upb", F.struct(*REPORT_ORDER)).alias("exposure"),
            F.max("ended_at.date").alias("date"),
        )
        .withColumn("net_loss", F.expr("exposure + costs - recoveries"))
        .join(loans.hint("merge"), LOAN_KEY)
    )


def loss_severity(liquidated: DataFrame) -> DataFrame:
    """Compute loss per dollar of exposure from :func:`liquidated_loans`, by agency, vintage and zero-balance code."""
    return (
        liquidated.groupBy("agency_id", "vintage", "zero_balance_code")
        .agg(
            F.count("*").alias("loans"),
            *[total(name).alias(name) for name in ("exposure", "costs", "recoveries")],
        )
        .withColumn(
            "severity", ratio(F.expr("exposure + costs - recoveries"), "exposure")
        )
    )


def mean_severity(loans: DataFrame, history: DataFrame) -> float | None:
    """Return the loss per dollar of exposure across all liquidated loans, or ``None`` if there are none."""
    return (
        liquidated_loans(loans, history)
        .agg(ratio(total("net_loss"), total("exposure")))
        .first()[0]
    )


def _extract_liquidations(history: DataFrame) -> DataFrame:
    is_fannie = F.col("agency_id") == FANNIE.id
    termination = F.struct(
        F.struct(*REPORT_ORDER).alias("ended_at"),
        "zero_balance_code",
        F.expr("coalesce(net_sale_proceeds, net_sales_proceeds) IS NOT NULL AS sold"),
        F.when(is_fannie, _sum_amounts(FANNIE_COSTS))
        .otherwise(-F.zeroifnull("expenses"))
        .alias("costs"),
        F.when(is_fannie, _sum_amounts(FANNIE_RECOVERIES))
        .otherwise(_sum_amounts(FREDDIE_RECOVERIES))
        .alias("recoveries"),
    )
    first_terminations = (
        termination_rows(history)
        .groupBy(*LOAN_KEY)
        .agg(F.min(termination).alias("ending"))
    )
    return first_terminations.select(*LOAN_KEY, "ending.*").where(
        f"sold AND zero_balance_code IN {LIQUIDATION_CODES}"
    )


def _sum_amounts(amount_cols: tuple[str, ...]) -> Column:
    return F.expr(" + ".join(f"zeroifnull({name})" for name in amount_cols))
