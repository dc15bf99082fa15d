"""Expose a book's tables, the ``loan_monthly`` view and the ``cpr`` function to Spark SQL."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lienbook.plans.book import Book
from lienbook.storage import schemas

PANEL_VIEW = "loan_monthly"
VIEWS = (*schemas.TABLES, PANEL_VIEW)

_CPR_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION cpr(monthly_rate DOUBLE) RETURNS DOUBLE
    COMMENT 'A monthly rate compounded to an annual percentage'
    RETURN (1 - pow(1 - monthly_rate, 12)) * 100
"""


def book_views(book: Book, view_names: Iterable[str] = VIEWS) -> dict[str, DataFrame]:
    """Return the DataFrame for each of the given views, keyed by view name."""
    return {
        name: _panel_view(book) if name == PANEL_VIEW else book.table(name)
        for name in view_names
    }


def _panel_view(book: Book) -> DataFrame:
    monthly_columns = [
        name
        for name in schemas.MONTHLY_OBSERVATIONS
        if name not in ("loan_id", "zero_balance_date")
    ]
    panel = book.panel(book.table("loans"))
    return panel.selectExpr(
        *schemas.LOANS,
        "id AS loan_id",
        *monthly_columns,
        "current_weight",
        "previous_weight",
    )


def offer(spark: SparkSession, views: Mapping[str, DataFrame]) -> None:
    """Register the ``cpr`` function and a temporary view for each DataFrame in the session."""
    spark.sql(_CPR_FUNCTION)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_views(book: Book) -> None:
    """Register all of a book's tables as temporary views, for use in notebooks and ``spark.sql``."""
    offer(book.spark, book_views(book))


def run_sql(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL statement against the given views."""
    offer(spark, views)
    return spark.sql(statement)


def query_book(book: Book, statement: str) -> DataFrame:
    """Run a SQL statement against a book. Only tables named in the statement are read or derived."""
    return run_sql(
        book.spark, statement, book_views(book, find_referenced_names(VIEWS, statement))
    )


def find_referenced_names(names: Iterable[str], statement: str) -> list[str]:
    """Return the names that appear in the statement as whole words, ignoring case."""
    return [
        name for name in names if re.search(rf"\b{name}\b", statement, re.IGNORECASE)
    ]
