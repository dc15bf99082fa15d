"""Prepayment, delinquency, equity, loss and servicing queries over the full loan-month panel."""

from pyspark.sql import DataFrame, SparkSession

from lienbook.agencies import FANNIE
from lienbook.models.severity import SEVERITY_TERMS, fit_least_squares, severity_frame
from lienbook.operators import (
    collateral,
    delinquency,
    lenders,
    prepayment,
    refinance,
    rollforward,
)
from lienbook.operators.history import PREPAID_CODE
from lienbook.plans.book import LoanDetailLevel, StagedBook, open_book
from lienbook.plans.sql import PANEL_VIEW, run_sql
from lienbook.storage.scratch import materialize_to_scratch

PREPAYMENT_SPEEDS_STATEMENT = f"""
    WITH speeds AS (
        SELECT
            agency_id,
            vintage,
            date,
            zeroifnull(sum(previous_weight)) AS balance,
            zeroifnull(sum(previous_weight) FILTER (WHERE zero_balance_code = {PREPAID_CODE})) AS prepaid_balance,
            try_divide(double(prepaid_balance), double(balance)) AS monthly_rate
        FROM loan_monthly
        GROUP BY agency_id, vintage, date
    )
    SELECT *, cpr(monthly_rate) AS cpr FROM speeds
"""


def prepayment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly prepayment speeds by agency and vintage with a SQL query on the panel view."""
    book = open_book(spark, folder)
    return run_sql(
        spark,
        PREPAYMENT_SPEEDS_STATEMENT,
        {PANEL_VIEW: book.panel(book.loans(detail=LoanDetailLevel.TERMS))},
    )


def prepayment_by_rate_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prepayment speed by rate incentive (the loan's rate minus the current market rate)."""
    book = open_book(spark, folder)
    return prepayment.prepayment_by_rate_incentive(
        book.panel(book.loans(detail=LoanDetailLevel.TERMS)), book.mortgage_rates
    )


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly transition matrix between delinquency states for each year."""
    book = open_book(spark, folder)
    return delinquency.delinquency_roll_rates(
        book.panel(book.loans(detail=LoanDetailLevel.TERMS))
    )


def roll_rate_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project three-year outcomes for loans in each delinquency state using each year's roll rates."""
    return delinquency.roll_rate_projection(delinquency_roll_rates(spark, folder))


def delinquency_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spell of consecutive delinquent months and its outcome."""
    book = open_book(spark, folder)
    return delinquency.delinquency_spells(
        book.reports(book.loans(detail=LoanDetailLevel.TERMS), repeats=False)
    )


def modification_redefaults(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of modified loans that become seriously delinquent again within a year."""
    book = open_book(spark, folder)
    return delinquency.modification_redefaults(
        book.loans(detail=LoanDetailLevel.TERMS), book.history, book.key
    )


def approx_delinquent_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active and ever-delinquent loan counts by state and year, with totals."""
    book = open_book(spark, folder)
    return delinquency.approx_delinquent_loans(
        book.loans(detail=LoanDetailLevel.TERMS), book.history, book.key
    )


def negative_equity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of outstanding balance in negative equity by state and month."""
    book = open_book(spark, folder).prepared()
    monthly_df = book.reports(
        book.loans(detail=LoanDetailLevel.PRICE_INDEX), repeats=False
    )
    return collateral.negative_equity_by_state(monthly_df, book.hpi_values)


def approx_current_ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of current LTV by vintage and year."""
    book = open_book(spark, folder).prepared()
    return collateral.approx_current_ltv_quantiles(
        book.panel(book.loans(detail=LoanDetailLevel.PRICE_INDEX)), book.hpi_values
    )


def loss_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate liquidation losses by agency, vintage and termination type. Requires unmodified staged balances."""
    book = StagedBook(spark, folder)
    return collateral.loss_severity(
        collateral.liquidated_loans(
            book.loans(detail=LoanDetailLevel.TERMS), book.history
        )
    )


def loss_severity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the loss severity of liquidated loans on equity, insurance, loan size and time in default."""
    book = StagedBook(spark, folder)
    liquidated_df = collateral.liquidated_loans(
        book.loans(detail=LoanDetailLevel.PRICE_INDEX), book.history
    )
    model_df = materialize_to_scratch(
        severity_frame(liquidated_df, book.hpi_values), "severity-frame"
    )
    return fit_least_squares(model_df, SEVERITY_TERMS, "severity").withColumnRenamed(
        "row_count", "loans"
    )


def balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly roll-forward of each agency's outstanding balance, with the movements that reconcile it."""
    book = StagedBook(spark, folder)
    return rollforward.balance_rollforward(
        book.loans(detail=LoanDetailLevel.TERMS), book.history
    )


def harp_refinance_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each HARP loan with the loan it refinanced, and report whether it defaulted."""
    loans_df = open_book(spark, folder).loans(
        detail=LoanDetailLevel.OUTCOMES | LoanDetailLevel.PREDECESSOR
    )
    return refinance.harp_refinance_outcomes(loans_df)


def servicing_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate Fannie loan transfers between servicers by year. Freddie's history has no servicer names."""
    return lenders.servicing_transfers(
        lenders.transfer_rows(StagedBook(spark, folder, [FANNIE]).history)
    )
