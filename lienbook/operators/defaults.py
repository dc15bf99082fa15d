"""Balance-weighted default rates.

A loan counts as defaulted once it has been seriously delinquent, even if it later cures. Loan-level rates are weighted
by original balance and are 0 when there are no defaults. Monthly rates are weighted by start-of-month balance and are
null when there are no defaults. Callers filter the input to the vintages and months they need.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import (
    annualize,
    bucket,
    current_ltv,
    denoise,
    ratio,
    total,
    weighted_mean,
)
from lienbook.operators.history import REPORT_ORDER
from lienbook.operators.house_prices import with_current_hpi, max_hpi_drawdowns
from lienbook.operators.skew import number_rows

# Groups at or below this balance, in dollars, are too small to plot or rank.
BALANCE_FLOOR = 10**10

DEFAULTED = "first_serious_dq_date IS NOT NULL"
DEFAULTS_THIS_MONTH = "date = first_serious_dq_date"
AT_RISK = "(first_serious_dq_date IS NULL OR date <= first_serious_dq_date)"

# The note rate minus the spread. The study uses this value as its `sato` covariate.
MARKET_RATE_AT_ORIGINATION = "CAST(original_interest_rate - sato AS decimal(8,3))"


def _defaulted_balance() -> Column:
    return F.expr(f"sum(if({DEFAULTED}, original_upb, 0))")


def _volume_and_default_aggregates() -> list[Column]:
    return [
        F.count("*").alias("loan_count"),
        F.sum("original_upb").alias("original_balance"),
        _defaulted_balance().alias("defaulted_balance"),
    ]


def _is_above_floor(balance_col: str, min_balance: float) -> Column:
    return F.nvl(F.col(balance_col) > min_balance, F.lit(False)).alias("above_floor")


def default_rates_by_vintage(loans: DataFrame) -> DataFrame:
    """Aggregate volume, defaulted balance and balance-weighted credit metrics by vintage."""
    return loans.groupBy("vintage").agg(
        *_volume_and_default_aggregates(),
        weighted_mean("credit_score", "original_upb").alias("credit_score"),
        F.stddev_samp("credit_score").alias("credit_score_sd"),
        weighted_mean("oltv", "original_upb").alias("original_ltv"),
        weighted_mean("ocltv", "original_upb").alias("original_cltv"),
        weighted_mean("dti", "original_upb").alias("dti"),
    )


def credit_score_bands(by_vintage: DataFrame) -> DataFrame:
    """Add bands at one and two standard deviations above and below each vintage's mean credit score."""
    z_scores = {
        "score_low_2": -2,
        "score_low_1": -1,
        "score_high_1": 1,
        "score_high_2": 2,
    }
    return by_vintage.withColumns(
        {
            name: F.expr(f"credit_score + {z_score} * credit_score_sd")
            for name, z_score in z_scores.items()
        }
    )


def vintage_report(by_vintage: DataFrame) -> DataFrame:
    """Derive cumulative default rate, volume in billions and score bands from :func:`default_rates_by_vintage`."""
    summary = by_vintage.select(
        "vintage",
        ratio("defaulted_balance", "original_balance").alias("default_rate"),
        F.expr("double(original_balance) / 1e9 AS volume_billions"),
        "credit_score",
        "credit_score_sd",
    )
    return credit_score_bands(summary).drop("credit_score_sd")


def defaults_by_seller(loans: DataFrame) -> DataFrame:
    """Aggregate volume, defaulted balance and weighted credit metrics by seller, excluding null sellers."""
    return (
        loans.where("seller_name IS NOT NULL")
        .groupBy(F.expr("seller_name AS name"))
        .agg(
            *_volume_and_default_aggregates(),
            weighted_mean("credit_score", "original_upb").alias("fico"),
            weighted_mean("oltv", "original_upb").alias("oltv"),
        )
    )


def seller_ranking(
    by_seller: DataFrame, min_balance: float = BALANCE_FLOOR
) -> DataFrame:
    """Rank sellers by descending default rate, nulls first, and flag those above ``min_balance``."""
    rate = ratio("defaulted_balance", "original_balance")
    with_rates = by_seller.withColumns({"default_rate": rate, "worst_first": -rate})
    return number_rows(with_rates, ["worst_first", "name"], "ranking").select(
        "name",
        F.col("ranking").cast("int"),
        "loan_count",
        "default_rate",
        "fico",
        "oltv",
        _is_above_floor("original_balance", min_balance),
    )


def defaults_by_state(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, balance and default rate by state. Loans with a null state form their own group."""
    return _default_rates_by_geography(loans, "property_state")


def defaults_by_msa(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, balance and default rate by MSA. Loans outside any MSA form their own group."""
    return _default_rates_by_geography(loans, "msa")


def _default_rates_by_geography(loans: DataFrame, geo_col: str) -> DataFrame:
    balance = F.sum("original_upb")
    return loans.groupBy(geo_col).agg(
        F.count("*").alias("loan_count"),
        balance.alias("balance"),
        ratio(_defaulted_balance(), balance).alias("default_rate"),
    )


def hpi_drawdowns_with_default_rates(
    loans: DataFrame, hpi_indexes: DataFrame, hpi_values: DataFrame
) -> DataFrame:
    """Join each house price index's maximum drawdown to the default rate of the loans assigned to that index."""
    by_index = loans.groupBy("hpi_index_id").agg(
        F.count("*").alias("loan_count"),
        ratio(F.zeroifnull(_defaulted_balance()), total("original_upb")).alias(
            "default_rate"
        ),
    )
    return (
        hpi_indexes.join(max_hpi_drawdowns(hpi_values), "hpi_index_id")
        .join(by_index, "hpi_index_id", "left")
        .selectExpr(
            "hpi_index_id",
            "name",
            "worst_fall",
            "zeroifnull(loan_count) AS loan_count",
            "default_rate",
        )
    )


def at_risk_months(panel: DataFrame) -> DataFrame:
    """Filter to the months in which a loan could still default, up to and including its first default."""
    return panel.where(AT_RISK)


def monthly_default_rates_by_bucket(panel: DataFrame) -> DataFrame:
    """Sum defaulted and at-risk (``denom``) balances by vintage, month, 50-point score and 0.5-point rate buckets."""
    return panel.groupBy(
        "vintage",
        bucket("credit_score", 50).alias("fico_bucket"),
        bucket("original_interest_rate", Decimal("0.5"))
        .cast("decimal(8,1)")
        .alias("rate_bucket"),
        "date",
    ).agg(
        F.expr(
            f"sum(previous_weight) FILTER (WHERE {DEFAULTS_THIS_MONTH}) AS defaulted_balance"
        ),
        F.expr(f"sum(previous_weight) FILTER (WHERE {AT_RISK}) AS denom"),
    )


def default_rate_by_month(by_bucket: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_default_rates_by_bucket` by month, excluding each vintage's own calendar year."""
    return _monthly_default_rates(
        by_bucket.where("year(date) > vintage"), F.col("date")
    ).drop("balance")


def exposures(
    panel: DataFrame, hpi_values: DataFrame, *, true_spread: bool = False
) -> DataFrame:
    """Return at-risk loan-months with non-null credit score, DTI and LTV, adding current LTV and a default flag.

    Months without an HPI value are dropped. The study's ``sato`` covariate is the note rate minus the spread, which
    equals the market rate at origination. Set ``true_spread`` to keep the spread itself instead.
    """
    complete_cases = at_risk_months(panel).where(
        "credit_score IS NOT NULL AND dti IS NOT NULL AND oltv IS NOT NULL"
    )
    return with_current_hpi(complete_cases, hpi_values).withColumns(
        {
            "ccltv": current_ltv("previous_weight"),
            "sato": F.expr("sato" if true_spread else MARKET_RATE_AT_ORIGINATION),
            "defaulted": F.expr(f"if({DEFAULTS_THIS_MONTH}, 1, 0)"),
        }
    )


def loan_level_default_rates(at_risk: DataFrame) -> DataFrame:
    """Select the hazard model's input columns from :func:`exposures`."""
    id_cols = [
        "agency_id",
        "record_id",
        "loan_sequence_number",
        "vintage",
        "date",
        "loan_age",
    ]
    risk_factors = ["credit_score", "ccltv", "dti", "sato", "loan_purpose", "channel"]
    return at_risk.select(*id_cols, *risk_factors, "defaulted", "previous_weight")


def sample_exposures(
    at_risk: DataFrame, fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """Sample each loan-month with probability ``fraction``.

    Sampling uses a hash of the row key, so it is deterministic regardless of partitioning or task retries.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *LOAN_KEY, *REPORT_ORDER), 11
    )
    return at_risk.where(row_hash < fraction * 2**53)


def bucketed_default_rates(at_risk: DataFrame, *, collapse: bool = False) -> DataFrame:
    """Sum defaulted and at-risk (``denom``) balances from :func:`exposures`, labelled by risk bucket.

    By default, rows are grouped by exact score, DTI and rates and bucketed afterwards, so labels are not unique.
    ``collapse`` returns one row per label combination, a much smaller table that rolls up to the same curves.
    """
    buckets = {
        "credit_score": bucket("credit_score", 10),
        "dti": bucket("dti", 3),
        "sato": bucket("sato", Decimal("0.1")).cast("decimal(8,1)"),
    }
    dims = ["credit_score", "ccltv", "dti", "sato", "loan_purpose", "channel"]
    aggs = [
        F.expr(
            "sum(previous_weight) FILTER (WHERE defaulted = 1) AS defaulted_balance"
        ),
        F.expr("sum(previous_weight) AS denom"),
    ]
    df = at_risk.withColumn(
        "ccltv", bucket(F.floor(denoise("ccltv")), 5).try_cast("int")
    )
    if collapse:
        return df.withColumns(buckets).groupBy(*dims).agg(*aggs)
    return (
        df.groupBy(*dims, "original_interest_rate")
        .agg(*aggs)
        .withColumns(buckets)
        .drop("original_interest_rate")
    )


def default_curve_by_fico(
    bucketed: DataFrame, min_balance: float = BALANCE_FLOOR
) -> DataFrame:
    """Compute monthly and annualised default rates by credit score bucket, flagging buckets above ``min_balance``."""
    return _monthly_default_rates(
        bucketed, F.expr("credit_score AS fico_bucket")
    ).select("*", _is_above_floor("balance", min_balance))


def default_curve_by_ltv(
    bucketed: DataFrame, min_balance: float = BALANCE_FLOOR
) -> DataFrame:
    """Compute monthly and annualised default rates by current LTV bucket, flagging buckets above ``min_balance``."""
    return _monthly_default_rates(
        bucketed, F.expr("ccltv AS current_ltv_bucket")
    ).select("*", _is_above_floor("balance", min_balance))


def default_curve_by_spread(
    bucketed: DataFrame, min_balance: float = BALANCE_FLOOR
) -> DataFrame:
    """Compute monthly and annualised default rates by ``sato`` bucket, flagging buckets above ``min_balance``."""
    return _monthly_default_rates(bucketed, F.expr("sato AS spread_bucket")).select(
        "*", _is_above_floor("balance", min_balance)
    )


def _monthly_default_rates(balances: DataFrame, group_col: Column) -> DataFrame:
    balance = F.sum("denom")
    rate = ratio(F.sum("defaulted_balance"), balance)
    return balances.groupBy(group_col).agg(
        balance.cast("decimal(24,2)").alias("balance"),
        rate.alias("default_rate"),
        annualize(rate).alias("annualized_rate"),
    )
