"""Calendar months as consecutive integers, for arithmetic that ignores the day of the month."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert an index from :func:`month_number` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def origination_month(
    first_payment_date: Column | str = "first_payment_date",
) -> Column:
    """Estimate a loan's origination month as two months before its first payment."""
    return F.add_months(first_payment_date, -2)
