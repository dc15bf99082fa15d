"""Default rates by vintage, month, risk bucket, seller and loan age."""

from pyspark.sql import DataFrame, SparkSession

from lienbook.operators import defaults, seasoning
from lienbook.plans import study
from lienbook.plans.analysis import (
    BUBBLE_VINTAGES,
    CHARTED_VINTAGES,
    CURVE_MONTHS,
    PRE_CRISIS_VINTAGES,
    TRACKED_MONTHS,
    TRACKED_VINTAGES,
    exposures,
)
from lienbook.plans.book import Book, Vintages, open_book
from lienbook.storage.scratch import scratch_folder


def default_rates_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, defaulted balance and weighted credit quality for the 1999 to 2013 vintages."""
    return defaults.default_rates_by_vintage(
        open_book(spark, folder).loans(CHARTED_VINTAGES)
    )


def vintage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative default rate, volume and credit-score bands for the 1999 to 2013 vintages."""
    return defaults.vintage_report(default_rates_by_vintage(spark, folder))


def monthly_default_rates_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return defaulted and at-risk balances of the 2003 to 2011 vintages by score, rate and month (2006 to 2013)."""
    return _monthly_buckets(open_book(spark, folder), TRACKED_VINTAGES)


def default_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annualised default rate of the 2003 to 2007 vintages by month (2006 to 2013)."""
    return defaults.default_rate_by_month(
        _monthly_buckets(open_book(spark, folder), PRE_CRISIS_VINTAGES)
    )


def _monthly_buckets(book: Book, vintages: Vintages) -> DataFrame:
    return defaults.monthly_default_rates_by_bucket(
        book.panel(book.loans(vintages), TRACKED_MONTHS)
    )


def loan_level_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the at-risk months of bubble-era loans in 2009 and 2010, with current loan-to-value and a default flag."""
    return defaults.loan_level_default_rates(
        exposures(open_book(spark, folder).prepared())
    )


def bucketed_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return defaulted and at-risk balances of bubble-era loans from 2009 to 2011, labelled by risk bucket."""
    return defaults.bucketed_default_rates(
        exposures(open_book(spark, folder).prepared(), months=CURVE_MONTHS)
    )


def default_curve_by_fico(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default rate of bubble-era loans from 2009 to 2011 by credit score."""
    return defaults.default_curve_by_fico(_collapsed_buckets(spark, folder))


def default_curve_by_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default rate of bubble-era loans from 2009 to 2011 by current loan-to-value."""
    return defaults.default_curve_by_ltv(_collapsed_buckets(spark, folder))


def default_curve_by_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default rate of bubble-era loans from 2009 to 2011 by true spread over the market rate.

    This shows whether lenders priced in the default risk.
    """
    return defaults.default_curve_by_spread(
        _collapsed_buckets(spark, folder, true_spread=True)
    )


def _collapsed_buckets(
    spark: SparkSession, folder: str, *, true_spread: bool = False
) -> DataFrame:
    exposures_df = exposures(
        open_book(spark, folder).prepared(),
        months=CURVE_MONTHS,
        true_spread=true_spread,
    )
    return defaults.bucketed_default_rates(exposures_df, collapse=True)


def defaults_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's bubble-era volume, defaulted balance and weighted credit quality."""
    return defaults.defaults_by_seller(open_book(spark, folder).loans(BUBBLE_VINTAGES))


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by descending bubble-era default rate, and flag large sellers."""
    return defaults.seller_ranking(defaults_by_seller(spark, folder))


def cumulative_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative defaulted share of each vintage's balance by months on book."""
    return seasoning.cumulative_default_curves(
        open_book(spark, folder).loans(CHARTED_VINTAGES)
    )


def default_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each vintage's defaulted balance by resolution: paid off, liquidated or unresolved."""
    return seasoning.default_resolutions(open_book(spark, folder).loans())


def default_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default-free survival probability by loan age and credit score, accounting for censoring."""
    book = open_book(spark, folder)
    return seasoning.default_survival_curves(book.reports(book.loans()))


def run_default_study(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full study report, including maps and the hazard model, and return the descriptive chart data."""
    return study.run_default_study(spark, folder, scratch_folder(spark, "report"))
