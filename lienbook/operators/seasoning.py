"""Compute cumulative default and survival curves by loan age, and summarize default resolutions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import bucket, ratio, total
from lienbook.functions.months import month_number
from lienbook.operators.defaults import DEFAULTED, DEFAULTS_THIS_MONTH, at_risk_months
from lienbook.operators.history import LIQUIDATION_CODES, PREPAID_CODE


def cumulative_default_curves(loans: DataFrame) -> DataFrame:
    """Compute cumulative default rates, weighted by original balance, by vintage and months since first payment.

    Each curve covers every month from month 0 to the vintage's last default.
    """
    # Loans that never default are assigned to month 0 and contribute only to the total original balance.
    default_age = F.greatest(
        month_number("first_serious_dq_date") - month_number("first_payment_date"),
        F.lit(0),
    )
    totals_by_age = loans.groupBy("vintage", default_age.alias("age")).agg(
        F.expr(f"count_if({DEFAULTED}) AS loans"),
        total(F.expr(f"if({DEFAULTED}, original_upb, NULL)")).alias("balance"),
        total("original_upb").alias("lent"),
    )
    window = Window.partitionBy("vintage")
    dense_months = totals_by_age.withColumns(
        {
            "lent": F.sum("lent").over(window),
            "earlier_age": F.lag("age", default=-1).over(window.orderBy("age")),
        }
    ).selectExpr("*", "explode(sequence(earlier_age + 1, age)) AS months_on_book")

    cumulative_window = window.orderBy("months_on_book")
    defaulted_balance = F.expr("sum(if(months_on_book = age, balance, 0))").over(
        cumulative_window
    )
    return dense_months.select(
        "vintage",
        "months_on_book",
        F.expr("sum(if(months_on_book = age, loans, 0))")
        .over(cumulative_window)
        .alias("defaulted_loans"),
        defaulted_balance.cast("decimal(24,2)").alias("defaulted_balance"),
        ratio(defaulted_balance, "lent").alias("cumulative_rate"),
    )


def default_survival_curves(panel: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier default-free survival probability by loan age and 50-point credit score bucket.

    A loan is at risk only at the ages for which it has a report, so prepaid loans and gaps are censored.
    """
    # Pack each loan's ages into 64-bit bitmaps, so a task holds a few entries per loan instead of one per month.
    age_bit = "shiftleft(1L, loan_age & 63)"
    age_bitmaps = (
        at_risk_months(panel)
        .where("loan_age IS NOT NULL")
        .groupBy(
            *LOAN_KEY,
            bucket("credit_score", 50).alias("fico_bucket"),
            F.expr("loan_age & -64 AS first_age"),
        )
        .agg(
            F.expr(f"bit_or({age_bit}) AS reported"),
            F.expr(f"bit_or(if({DEFAULTS_THIS_MONTH}, {age_bit}, 0)) AS defaulted"),
        )
    )
    loan_ages = age_bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS step").where(
        "getbit(reported, step) = 1"
    )
    counts_by_age = loan_ages.groupBy(
        "fico_bucket", F.expr("first_age + step AS loan_age")
    ).agg(
        F.count("*").alias("at_risk"),
        F.expr("count_if(getbit(defaulted, step) = 1) AS defaults"),
    )
    cumulative_window = Window.partitionBy("fico_bucket").orderBy("loan_age")
    return counts_by_age.withColumn(
        "survival", F.product(F.expr("1 - defaults / at_risk")).over(cumulative_window)
    )


def default_resolutions(loans: DataFrame) -> DataFrame:
    """Summarize defaulted loans by vintage and resolution, including the mean months from default to resolution.

    Default is defined as serious delinquency, so this shows how much of the default rate ended in liquidation.
    """
    code = F.col("final_zero_balance_code")
    resolution = (
        F.when(code == PREPAID_CODE, "paid_off")
        .when(code.isin(*LIQUIDATION_CODES), "liquidated")
        .when(F.isnotnull(code), "other")
        .otherwise("unresolved")
    )
    months_to_resolution = month_number("final_zero_balance_date") - month_number(
        "first_serious_dq_date"
    )
    resolution_totals = (
        loans.where(DEFAULTED)
        .groupBy("vintage", resolution.alias("resolution"))
        .agg(
            F.count("*").alias("loans"),
            total("original_upb").alias("original_balance"),
            F.avg(months_to_resolution).alias("mean_months_to_end"),
        )
    )
    defaulted_balance = F.sum("original_balance").over(Window.partitionBy("vintage"))
    return resolution_totals.withColumn(
        "balance_share", ratio("original_balance", defaulted_balance)
    )
