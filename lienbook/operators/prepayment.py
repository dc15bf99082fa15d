"""Compute metrics and model inputs for prepayment, a competing risk to default."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.functions.finance import bucket, cpr, current_ltv, ratio, total
from lienbook.operators.defaults import at_risk_months
from lienbook.operators.enrich import with_market_rate
from lienbook.operators.history import PREPAID_CODE
from lienbook.operators.house_prices import with_current_hpi

PREPAYMENT_TERMS = ("credit_score", "ccltv", "incentive")


def with_rate_incentive(panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``incentive``: the note rate minus the market rate for the same loan term and month."""
    panel_with_rates = with_market_rate(panel, rates, "date")
    return panel_with_rates.withColumn(
        "incentive", F.expr("original_interest_rate - market_rate")
    )


def prepayment_by_rate_incentive(panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the refinance S-curve: prepayment speed (CPR) by year and half-point rate incentive bucket."""
    return (
        with_rate_incentive(panel, rates)
        .groupBy(
            F.year("date").alias("report_year"),
            bucket("incentive", Decimal("0.5"))
            .cast("decimal(8,1)")
            .alias("incentive_bucket"),
        )
        .agg(
            F.count("*").alias("loan_months"),
            total("previous_weight").alias("balance"),
            total(
                F.expr(f"if(zero_balance_code = {PREPAID_CODE}, previous_weight, NULL)")
            ).alias("prepaid_balance"),
        )
        .withColumn("cpr", cpr(ratio("prepaid_balance", "balance")))
    )


def prepayment_frame(
    panel: DataFrame, hpi_values: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the loan-months without nulls used to fit the prepayment hazard model. Loans are censored at default."""
    enriched = with_rate_incentive(
        with_current_hpi(at_risk_months(panel), hpi_values), rates
    )
    return (
        enriched.withColumn("ccltv", current_ltv("previous_weight"))
        .selectExpr(
            "loan_age",
            *PREPAYMENT_TERMS,
            f"if(zero_balance_code = {PREPAID_CODE}, 1, 0) AS prepaid",
        )
        .dropna()
    )
