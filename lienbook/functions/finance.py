"""Mortgage calculations. Amounts are summed as exact decimals and divided as doubles; division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loans of up to this many months are priced against the 15-year market rate, all others against the 30-year rate.
FIFTEEN_YEAR_TERM = 180


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def total(amount: Column | str) -> Column:
    """Aggregate function: sum a monetary column, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast("decimal(24,2)")


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: compute the weighted mean over rows where both value and weight are non-null."""
    value = _to_column(value)
    weight = _to_column(weight)
    return ratio(F.sum(value * weight), F.sum(F.when(F.isnotnull(value), weight)))


def bucket(value: Column | str, width: int | Decimal) -> Column:
    """Round down to a multiple of ``width``. With a ``Decimal`` width this is exact: 5.8 stays 5.8 at width 0.1."""
    value = _to_column(value)
    if isinstance(width, int):
        return value - F.pmod(value, F.lit(width))
    # Scale to integers first, because modulo on decimals is much slower.
    scale = max(-width.as_tuple().exponent, 0)
    scaled_value = F.floor(value * 10**scale).cast("bigint")
    return bucket(scaled_value, int(width.scaleb(scale))) * F.lit(
        Decimal(1).scaleb(-scale)
    )


def denoise(value: Column | str) -> Column:
    """Round a double to nine decimal places, so that 79.99999999999999 falls in the same bucket as 80."""
    return F.rint(_to_column(value) * 1e9) / 1e9


def annualize(monthly_rate: Column | str) -> Column:
    """Compound a monthly rate over twelve months and return it as a fraction."""
    return 1 - F.pow(1 - _to_column(monthly_rate), 12)


def cpr(monthly_rate: Column | str) -> Column:
    """Compute the conditional prepayment rate (CPR): the annualised monthly rate, as a percentage."""
    return annualize(monthly_rate) * 100


def current_ltv(balance: Column | str) -> Column:
    """Compute combined loan-to-value, adjusted for the current ``balance`` and house price changes since origination.

    Requires the columns ``ocltv``, ``oltv``, ``original_upb``, ``hpi_at_origination`` and ``hpi`` (the month's index).
    """
    return (
        F.nvl("ocltv", "oltv")
        * ratio(balance, "original_upb")
        * F.try_divide("hpi_at_origination", "hpi")
    )


def market_rate() -> Column:
    """Select the zero-point market rate for ``original_loan_term``. A null term defaults to the 30-year rate."""
    is_short_term = F.col("original_loan_term") <= FIFTEEN_YEAR_TERM
    return F.when(is_short_term, F.col("zero_point_rate_15_year")).otherwise(
        F.col("zero_point_rate_30_year")
    )
