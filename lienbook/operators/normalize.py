"""Normalize each agency's loan and history rows to common column names, types and codes.

These are stateless projections, so they work on both streaming and batch DataFrames. All differences between the
agencies' file formats are resolved here, so downstream steps process both agencies in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import FANNIE, FREDDIE, Agency
from lienbook.functions.keys import recode
from lienbook.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_month_year,
    parse_year_month,
)
from lienbook.sources.layouts import MONEY, RATIO

# Map Fannie's occupancy and purpose codes to the common codes (Freddie's).
FANNIE_OCCUPANCY = {"P": "O", "S": "S", "I": "I"}
FANNIE_PURPOSE = {"P": "P", "C": "C", "R": "N", "U": "U"}

# Raw delinquency statuses: those that indicate a default for Fannie, and the only ones that do not for Freddie.
FANNIE_DEFAULT_STATUSES = ("2", "3", "4", "5", "6")
FREDDIE_PERFORMING_STATUSES = ("0", "1")

# Sentinel months-delinquent value for Freddie's status R (repossessed property).
REPOSSESSED_STATUS = 999


def normalize_fannie_loans(acquisitions: DataFrame) -> DataFrame:
    """Normalize Fannie's loan rows to the common schema. Unparseable values become null; no rows are dropped."""
    renamed = acquisitions.withColumnsRenamed(
        {
            "original_ltv": "oltv",
            "original_cltv": "ocltv",
            "first_time_homebuyer_indicator": "first_time_homebuyer_flag",
        }
    )
    first_payment = parse_month_year(F.col("first_payment_date"))
    null_string = F.expr("string(NULL)")
    return renamed.withColumns(
        {
            "agency_id": F.lit(FANNIE.id),
            "first_payment_date": first_payment,
            "vintage": F.year(first_payment),
            "maturity_date": _maturity_date(first_payment, F.col("original_loan_term")),
            "occupancy_status": recode("occupancy_status", FANNIE_OCCUPANCY),
            "loan_purpose": recode("loan_purpose", FANNIE_PURPOSE),
            # Only the first three digits of the postal code are published.
            "postal_code": parse_integer(F.expr("zip_code || '00'")),
            "number_of_units": parse_integer(F.col("number_of_units")),
            "mip": F.round("mip").cast("int"),
            "dti": F.round("dti").cast("int"),
            # Fannie's dataset excludes loans with a prepayment penalty.
            "prepayment_penalty_flag": F.lit("N"),
            "super_conforming_flag": null_string,
            # These three columns are not in the loan file; they are populated later from history and the HARP mapping.
            "msa": F.expr("bigint(NULL)"),
            "servicer_name": null_string,
            "pre_harp_loan_sequence_number": null_string,
        }
    ).drop("origination_date", "zip_code")


def _maturity_date(first_payment: Column, term: Column) -> Column:
    """Add ``term`` months to the first payment date, returning null if the year would be out of range."""
    return F.when(
        (F.year(first_payment) + term / 12).between(1, 9999),
        F.add_months(first_payment, term),
    )


def normalize_freddie_loans(originations: DataFrame) -> DataFrame:
    """Normalize Freddie's loan rows to the common schema. Unparseable values become null; no rows are dropped."""
    first_payment = parse_year_month(F.col("first_payment_date"))
    return originations.withColumns(
        {
            "agency_id": F.lit(FREDDIE.id),
            "first_payment_date": first_payment,
            "vintage": F.year(first_payment),
            "maturity_date": parse_year_month(F.col("maturity_date")),
            "oltv": F.col("oltv").try_cast(RATIO),
            **{
                name: parse_integer(F.col(name))
                for name in ("credit_score", "mip", "dti", "postal_code")
            },
            "co_borrower_credit_score": F.expr("int(NULL)"),
            "mortgage_insurance_type": F.expr("int(NULL)"),
            "relocation_mortgage_indicator": F.expr("string(NULL)"),
        }
    )


def normalize_fannie_history(performance: DataFrame) -> DataFrame:
    """Normalize Fannie's monthly performance rows to the common schema; see :func:`normalize_history`."""
    status = F.col("dq_status")
    return _normalize_common_history(performance, FANNIE).withColumns(
        {
            "marks_default": status.isin(*FANNIE_DEFAULT_STATUSES),
            "dq_status": _parse_months_delinquent(status),
            "zero_balance_date": parse_month_year(F.col("zero_balance_date")),
            "repurchase_flag": F.col("repurchase_make_whole_proceeds_flag"),
            "msa": F.nullifzero("msa"),
        }
    )


def normalize_freddie_history(performance: DataFrame) -> DataFrame:
    """Normalize Freddie's monthly performance rows to the common schema; see :func:`normalize_history`."""
    status = F.col("dq_status")
    return _normalize_common_history(performance, FREDDIE).withColumns(
        {
            "marks_default": ~status.isin(*FREDDIE_PERFORMING_STATUSES),
            "dq_status": F.when(status == "R", REPOSSESSED_STATUS).otherwise(
                _parse_months_delinquent(status)
            ),
            "zero_balance_date": parse_year_month(F.col("zero_balance_effective_date")),
            "last_paid_installment_date": parse_year_month(F.col("ddlpi")),
            "net_sales_proceeds": parse_decimal(F.col("net_sales_proceeds"), MONEY),
            "msa": F.expr("bigint(NULL)"),
            "servicer_name": F.expr("string(NULL)"),
        }
    )


def _parse_months_delinquent(status: Column) -> Column:
    # Fast path: nearly every row is current (status "0") and can skip the regex.
    return F.when(status == "0", 0).otherwise(parse_integer(status))


def _normalize_common_history(performance: DataFrame, agency: Agency) -> DataFrame:
    code = F.col("zero_balance_code")
    return performance.withColumnRenamed("reporting_period", "date").withColumns(
        {
            "agency_id": F.lit(agency.id),
            "raw_dq_status": F.col("dq_status"),
            "marks_end": F.isnotnull(code),
            "zero_balance_code": parse_integer(code),
        }
    )


def normalize_loans(raw: DataFrame, agency: Agency) -> DataFrame:
    """Normalize the given agency's loan rows to the common schema. Rows are not deduplicated."""
    return {FANNIE: normalize_fannie_loans, FREDDIE: normalize_freddie_loans}[agency](
        raw
    )


def normalize_history(raw: DataFrame, agency: Agency) -> DataFrame:
    """Normalize the given agency's monthly rows to the common schema, with the reporting period as ``date``.

    Two flags are derived from the raw strings before parsing, because an unparseable value can still set them:
    ``marks_default`` (the status is a serious delinquency) and ``marks_end`` (the zero-balance code is not null).
    """
    return {FANNIE: normalize_fannie_history, FREDDIE: normalize_freddie_history}[
        agency
    ](raw)
