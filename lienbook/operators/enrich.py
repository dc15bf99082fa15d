"""Enrich normalised loans from their history and the market lookup tables. No step drops or duplicates a loan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import FANNIE, HARP_BATCH, LOAN_KEY
from lienbook.functions.finance import market_rate
from lienbook.functions.keys import loan_id
from lienbook.functions.months import origination_month
from lienbook.operators.history import (
    latest_msa,
    loan_events,
    loan_summaries,
    original_servicer,
)
from lienbook.operators.house_prices import NATIONAL_INDEX_ID


def with_outcomes(
    loans: DataFrame, history: DataFrame, key: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Add each loan's first default and first termination, and fill a null MSA or servicer from its history.

    The summaries are joined separately because Spark eliminates a left join to an aggregate when none of its columns
    is used. Most reports need only the events, which are derived from a few percent of the history rows.
    """
    for summarize in (loan_events, latest_msa, original_servicer):
        loans = loans.join(summarize(history, key).hint("merge"), list(key), "left")
    return _fill_from_history(loans)


def with_all_outcomes(
    loans: DataFrame, condensed: DataFrame, key: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Add the :func:`with_outcomes` columns in one join to a condensed history, for callers that need all of them."""
    return _fill_from_history(
        loans.join(loan_summaries(condensed, key).hint("merge"), list(key), "left")
    )


def _fill_from_history(loans: DataFrame) -> DataFrame:
    filled_cols = {
        "msa": F.nvl("msa", "latest_msa"),
        "servicer_name": F.nvl("servicer_name", "original_servicer"),
    }
    return loans.withColumns(filled_cols).drop("latest_msa", "original_servicer")


def with_price_index(
    loans: DataFrame, hpi_indexes: DataFrame, hpi_values: DataFrame
) -> DataFrame:
    """Add the most granular house price index that covers each loan, and its value at origination.

    The MSA index is used if it starts earlier than one month before the first payment. Otherwise, the lookup falls
    back to the state, then the national index. There is no fallback if the chosen index has no value at origination.
    """
    msa_indexes = hpi_indexes.selectExpr(
        "hpi_index_id AS metro_index", "first_date AS metro_since"
    )
    state_indexes = hpi_indexes.groupBy(F.expr("name AS property_state")).agg(
        F.expr("min(hpi_index_id) AS state_index")
    )
    origination_hpi = hpi_values.selectExpr(
        "hpi_index_id", "date AS originated", "hpi AS hpi_at_origination"
    )
    return (
        loans.join(
            msa_indexes,
            F.expr(
                "msa = metro_index AND add_months(first_payment_date, -1) > metro_since"
            ),
            "left",
        )
        .join(state_indexes, "property_state", "left")
        .withColumns(
            {
                "hpi_index_id": F.coalesce(
                    "metro_index", "state_index", F.lit(NATIONAL_INDEX_ID)
                ),
                "originated": origination_month(),
            }
        )
        .join(origination_hpi, ["hpi_index_id", "originated"], "left")
        .drop("metro_index", "metro_since", "state_index", "originated")
    )


def with_market_rate(df: DataFrame, rates: DataFrame, month_col: str) -> DataFrame:
    """Add the ``market_rate`` for each row's loan term and the month in ``month_col``, or null if there is none."""
    rate_lookup = rates.selectExpr(
        f"rate_month AS {month_col}",
        "zero_point_rate_15_year",
        "zero_point_rate_30_year",
    )
    with_rate = df.join(rate_lookup, month_col, "left").withColumn(
        "market_rate", market_rate()
    )
    return with_rate.drop("zero_point_rate_15_year", "zero_point_rate_30_year")


def with_spread(loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``market_rate`` at origination and ``sato``, the note rate minus that market rate."""
    with_rate = with_market_rate(
        loans.withColumn("originated", origination_month()), rates, "originated"
    )
    return with_rate.withColumn(
        "sato", F.expr("original_interest_rate - market_rate")
    ).drop("originated")


def with_predecessor(loans: DataFrame, harp_mapping: DataFrame) -> DataFrame:
    """Look up the pre-HARP loan number for each Fannie HARP loan. Freddie's loan rows already include it."""
    predecessors = harp_mapping.groupBy(
        F.expr("post_harp_loan_sequence_number AS loan_sequence_number")
    ).agg(F.expr("min(pre_harp_loan_sequence_number) AS mapped_predecessor"))
    is_fannie_harp = f"agency_id = {FANNIE.id} AND batch = '{HARP_BATCH}'"
    predecessor = F.expr(
        f"if({is_fannie_harp}, mapped_predecessor, pre_harp_loan_sequence_number)"
    )
    joined = loans.join(predecessors, "loan_sequence_number", "left")
    return joined.withColumn("pre_harp_loan_sequence_number", predecessor).drop(
        "mapped_predecessor"
    )


def with_loan_id(loans: DataFrame) -> DataFrame:
    """Add the surrogate key ``id`` that the warehouse's history tables use to reference a loan."""
    return loans.withColumn(
        "id", loan_id(F.col("agency_id"), F.col("loan_sequence_number"))
    )
