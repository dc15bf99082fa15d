"""Cohorts and observation windows for the loan default study's nine tables, and the job that materializes them."""

import datetime
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.operators import defaults, geography
from lienbook.operators.history import MonthRange
from lienbook.plans.book import (
    Book,
    LoanDetailLevel,
    StoredBook,
    Vintages,
    filter_by_vintage,
)
from lienbook.plans.lookups import report_repeated_keys
from lienbook.plans.sql import find_referenced_names, offer, query_book
from lienbook.session import run_concurrently, union_by_name
from lienbook.storage import files
from lienbook.storage.scratch import materialize, materialize_to_scratch
from lienbook.storage.warehouse import Warehouse


def month_range_for_years(start_year: int, end_year: int) -> MonthRange:
    """Return the month range from January of ``start_year`` through December of ``end_year``."""
    return datetime.date(start_year, 1, 1), datetime.date(end_year, 12, 1)


# Study cohorts, as inclusive vintage ranges.
CHARTED_VINTAGES: Vintages = (1999, 2013)
TRACKED_VINTAGES: Vintages = (2003, 2011)
PRE_CRISIS_VINTAGES: Vintages = (2003, 2007)
BUBBLE_VINTAGES: Vintages = (2005, 2007)

# Observation windows for the monthly rates, the risk curves, the hazard model and its backtest.
TRACKED_MONTHS = month_range_for_years(2006, 2013)
CURVE_MONTHS = month_range_for_years(2009, 2011)
MODEL_MONTHS = month_range_for_years(2009, 2010)
BACKTEST_MONTHS = month_range_for_years(2011, 2011)

# Maps each of the nine tables to its balance column, if any.
BALANCE_COLUMNS = {
    "default_rates_by_vintage": "original_balance",
    "monthly_default_rates_by_bucket": "denom",
    "loan_level_default_rates": "previous_weight",
    "bucketed_default_rates": "denom",
    "defaults_by_seller": "original_balance",
    "defaults_by_state": "balance",
    "defaults_by_msa": "balance",
    "msa_names": None,
    "msa_county_mapping": None,
}

# Required loan columns. Any other columns a staged book could derive are pruned and never computed.
_LOAN_COLUMNS = [
    *[
        "agency_id",
        "loan_sequence_number",
        "vintage",
        "first_serious_dq_date",
        "seller_name",
        "property_state",
        "msa",
    ],
    *[
        "credit_score",
        "dti",
        "original_interest_rate",
        "sato",
        "loan_purpose",
        "channel",
    ],
    *["original_upb", "oltv", "ocltv", "hpi_index_id", "hpi_at_origination"],
]

# Required panel columns: each observation's identifiers and outcome, the risk factors, and the current LTV inputs.
_PANEL_COLUMNS = [
    *[
        "agency_id",
        "record_id",
        "loan_sequence_number",
        "vintage",
        "date",
        "loan_age",
        "first_serious_dq_date",
    ],
    *[
        "credit_score",
        "dti",
        "original_interest_rate",
        "sato",
        "loan_purpose",
        "channel",
    ],
    *[
        "previous_weight",
        "original_upb",
        "oltv",
        "ocltv",
        "hpi_index_id",
        "hpi_at_origination",
    ],
]

_LOOKUP_KEYS = {
    "msa_names": ["msa"],
    "msa_county_mapping": ["msa", "state_fips", "county_fips"],
}


def exposures(
    book: Book,
    vintages: Vintages = BUBBLE_VINTAGES,
    months: MonthRange = MODEL_MONTHS,
    *,
    true_spread: bool = False,
) -> DataFrame:
    """Return a cohort's at-risk loan-months within a window. Defaults to the hazard model's cohort and window."""
    panel_df = book.panel(book.loans(vintages, LoanDetailLevel.MARKET), months)
    return defaults.exposures(panel_df, book.hpi_values, true_spread=true_spread)


def analysis_tables(book: Book, *, collapse: bool = False) -> dict[str, DataFrame]:
    """Return the nine tables as lazy DataFrames. ``collapse`` gives ``bucketed_default_rates`` one row per label.

    The cohorts and windows are nested, so the history is scanned once into a column-pruned panel covering the widest.
    """
    loans_df = book.reusable_loans(LoanDetailLevel.MARKET, _LOAN_COLUMNS)
    bubble_loans_df = filter_by_vintage(loans_df, BUBBLE_VINTAGES)
    panel_df = materialize_to_scratch(
        book.panel(
            filter_by_vintage(loans_df, TRACKED_VINTAGES), TRACKED_MONTHS
        ).select(*_PANEL_COLUMNS),
        "panel",
    )
    crisis_panel_df = filter_by_vintage(panel_df, BUBBLE_VINTAGES).where(
        F.col("date").between(*CURVE_MONTHS)
    )
    exposures_df = defaults.exposures(crisis_panel_df, book.hpi_values)
    model_exposures_df = exposures_df.where(F.col("date").between(*MODEL_MONTHS))
    counties_df = book.table("raw_msa_county_mappings")
    return {
        "default_rates_by_vintage": defaults.default_rates_by_vintage(
            filter_by_vintage(loans_df, CHARTED_VINTAGES)
        ),
        "monthly_default_rates_by_bucket": defaults.monthly_default_rates_by_bucket(
            panel_df
        ),
        "loan_level_default_rates": defaults.loan_level_default_rates(
            model_exposures_df
        ),
        "bucketed_default_rates": defaults.bucketed_default_rates(
            exposures_df, collapse=collapse
        ),
        "defaults_by_seller": defaults.defaults_by_seller(bubble_loans_df),
        "defaults_by_state": defaults.defaults_by_state(bubble_loans_df),
        "defaults_by_msa": defaults.defaults_by_msa(bubble_loans_df),
        "msa_names": geography.msa_names(counties_df),
        "msa_county_mapping": geography.msa_county_mapping(counties_df),
    }


def prepare_analysis_tables(
    spark: SparkSession, warehouse_folder: str, book: Book | None = None
) -> DataFrame:
    """Rebuild the nine tables under ``<warehouse>/analysis`` and register them by name for SQL queries.

    Uses the warehouse's own loans and history unless another ``book`` is given. Returns each table's row count and
    total balance.
    """
    tables = analysis_tables(
        book or StoredBook(Warehouse.open(spark, warehouse_folder))
    )
    materialized = _for_each_table(
        spark,
        lambda name: materialize(
            tables[name], _analysis_folder(warehouse_folder), name
        ),
    )
    report_repeated_keys(materialized, _LOOKUP_KEYS)
    offer(spark, materialized)
    return union_by_name(
        _summarize_table(name, df) for name, df in materialized.items()
    )


def read_analysis_tables(
    spark: SparkSession, warehouse_folder: str
) -> Mapping[str, DataFrame]:
    """Read the tables written by :func:`prepare_analysis_tables`."""
    return _for_each_table(
        spark,
        lambda name: spark.read.parquet(f"{_analysis_folder(warehouse_folder)}/{name}"),
    )


def query_warehouse(
    spark: SparkSession, warehouse_folder: str, query: str
) -> DataFrame:
    """Run a SQL query against the warehouse tables, the panel view, ``cpr`` and the prepared analysis tables."""
    table_names = find_referenced_names(
        BALANCE_COLUMNS.keys()
        & files.find(spark, _analysis_folder(warehouse_folder), "*"),
        query,
    )
    offer(
        spark,
        {
            name: spark.read.parquet(f"{_analysis_folder(warehouse_folder)}/{name}")
            for name in table_names
        },
    )
    return query_book(StoredBook(Warehouse.open(spark, warehouse_folder)), query)


def _analysis_folder(warehouse_folder: str) -> str:
    return f"{warehouse_folder}/analysis"


def _for_each_table(
    spark: SparkSession, action: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    results = run_concurrently(
        spark, *[partial(action, name) for name in BALANCE_COLUMNS]
    )
    return dict(zip(BALANCE_COLUMNS, results, strict=True))


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    balance_expr = f"sum({BALANCE_COLUMNS[name]})" if BALANCE_COLUMNS[name] else "NULL"
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"CAST({balance_expr} AS decimal(24,2)) AS total_balance",
    )
