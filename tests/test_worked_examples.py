"""Small test cases with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pytest import approx

from lienbook.operators import defaults, geography, house_prices
from lienbook.operators.history import latest_msa, terminations
from lienbook.plans.book import LoanDetailLevel, StagedBook
from lienbook.queries import default_rates, performance
from lienbook.session import create_small_dataframe
from lienbook.sources import layouts
from tests.support import (
    make_arrow_table,
    history,
    month,
    collect_sorted_rows,
    write_staged,
)

LOAN_A = {"loan_sequence_number": "A"}


@pytest.fixture(scope="module")
def troubled_loan(spark, tmp_path_factory):
    """Stage a Freddie loan of 100,000 with a null balance, an unknown status, no April record and two terminations."""
    staged_dir = write_staged(
        tmp_path_factory.mktemp("troubled"),
        freddie_originations=[{"loan_sequence_number": "A", "original_upb": 100_000}],
        freddie_performance=[
            *history(
                "A",
                "2009-01",
                current_upb=[None, 99_000, 98_000],
                dq_status=["0", "1", "XX"],
            ),
            *history(
                "A",
                "2009-05",
                current_upb=[98_000, 0, 0],
                dq_status="3RR",
                zero_balance_code=[None, "09", "06"],
            ),
            *history("orphan", "2009-01", dq_status=["0"]),
        ],
        fannie_acquisitions=[LOAN_A],
    )
    return StagedBook(spark, staged_dir)


def test_previous_values_and_weights(troubled_loan):
    panel_df = troubled_loan.panel(troubled_loan.loans())
    columns = [
        "date",
        "current_upb",
        "previous_upb",
        "dq_status",
        "previous_dq_status",
        "previous_weight",
    ]
    assert collect_sorted_rows(panel_df, *columns) == [
        (month("2009-01"), 100_000, None, 0, None, 100_000),
        (month("2009-02"), 99_000, None, 1, 0, 100_000),
        (month("2009-03"), 98_000, 99_000, None, 1, 99_000),
        (month("2009-05"), 98_000, None, 3, None, 100_000),
        (month("2009-06"), 0, 98_000, 999, 3, 98_000),
        (month("2009-07"), 0, 0, 999, 999, 0),
    ]
    assert defaults.at_risk_months(panel_df).count() == 3


def test_date_range_filter_preserves_previous_month_values(troubled_loan):
    panel_df = troubled_loan.panel(
        troubled_loan.loans(), (month("2009-06"), month("2009-06"))
    )
    assert collect_sorted_rows(panel_df, "date", "previous_upb") == [
        (month("2009-06"), 98_000)
    ]


def test_outcomes_use_first_events_from_same_agency(troubled_loan):
    outcomes = collect_sorted_rows(
        troubled_loan.loans(),
        "agency_id",
        "first_serious_dq_date",
        "final_zero_balance_code",
    )
    assert outcomes == [(0, None, None), (1, month("2009-03"), 9)]
    terminations_df = terminations(
        troubled_loan.history, troubled_loan.loans(detail=LoanDetailLevel.TERMS)
    )
    assert collect_sorted_rows(
        terminations_df, "event_number", "zero_balance_code"
    ) == [(1, 9), (2, 6)]


def test_latest_msa_orders_by_month_then_64_bit_record_id(spark):
    rows = [
        ("later month", "2009-02", -(2**62), 1),
        ("later month", "2009-01", 2**62, 2),
        ("same month", "1969-12", 2**40, 1),
        ("same month", "1969-12", 2**40 - 1, 2),
        ("same month", "1969-12", -1, 3),
    ]
    raw_df = create_small_dataframe(
        spark, rows, "loan string, date string, record_id bigint, msa bigint"
    )
    history_df = raw_df.withColumn("date", raw_df.date.cast("date"))
    assert collect_sorted_rows(latest_msa(history_df, ["loan"])) == [
        ("later month", 1),
        ("same month", 1),
    ]


def test_price_index_and_spread(spark, tmp_path):
    def make_loan(loan_number, first_payment, msa, state, term):
        attributes = {
            "msa": msa,
            "property_state": state,
            "original_loan_term": term,
            "original_interest_rate": 6.25,
        }
        return {
            "loan_sequence_number": loan_number,
            "first_payment_date": first_payment,
        } | attributes

    quarter = {"yr": 2005, "qtr": 1}
    rates = {
        "rate_month": month("2005-03"),
        "zero_point_rate_30_year": 5.8,
        "zero_point_rate_15_year": 5.3,
    }
    staged_dir = write_staged(
        tmp_path,
        freddie_originations=[
            make_loan("early", 200504, 500, "CA", 360),
            make_loan("in time", 200505, 500, "CA", None),
            make_loan("island", 200505, None, "PR", 180),
        ],
        hpi_national=[
            quarter | {"division": "USA", "index_po_not_seasonally_adjusted": 100.0}
        ],
        hpi_state=[
            quarter | {"state": state, "index_nsa": 150.0} for state in ("CA", "AK")
        ],
        hpi_metro_purchase=[
            quarter | {"cbsa": 500, "metro_name": "Bay", "index_nsa": 200.0}
        ],
        mortgage_rates=[rates],
    )
    enriched_df = StagedBook(spark, staged_dir).loans(detail=LoanDetailLevel.MARKET)
    assert collect_sorted_rows(
        enriched_df,
        "loan_sequence_number",
        "hpi_index_id",
        "hpi_at_origination",
        "sato",
    ) == [
        ("early", 2, None, None),
        ("in time", 500, 200.0, Decimal("0.45")),
        ("island", 0, 100.0, Decimal("0.95")),
    ]


def test_hpi_is_interpolated_geometrically_between_quarters(spark):
    rows = [(1, "Old", 2000, 1, 100.0), (1, "New", 2000, 2, 133.1)]
    rows += [(2, "Lone", 2001, 4, 50.0), (2, "Twice", 2001, 4, 200.0)]
    quarterly_df = create_small_dataframe(
        spark,
        rows,
        "hpi_index_id bigint, name string, yr int, qtr int, index_nsa double",
    )
    monthly_df = house_prices.interpolate_hpi(
        quarterly_df.selectExpr("*", "'State' AS type")
    )
    assert collect_sorted_rows(monthly_df, "name", "date", "hpi") == [
        ("Lone", month("2001-12"), approx(100)),
        ("Old", month("2000-03"), 100.0),
        ("Old", month("2000-04"), approx(110)),
        ("Old", month("2000-05"), approx(121)),
        ("Old", month("2000-06"), 133.1),
    ]


def test_vintage_default_rate_is_weighted_but_score_stddev_is_not(spark, tmp_path):
    loans = [
        {
            "loan_sequence_number": loan_number,
            "first_payment_date": "1/2006",
            "original_upb": original_upb,
            "credit_score": score,
        }
        for loan_number, original_upb, score in [
            ("A", 100, 700),
            ("B", 300, 800),
            ("C", 600, None),
        ]
    ]
    cured_history = history("A", "2009-01", dq_status="20")
    staged_dir = write_staged(
        tmp_path, fannie_acquisitions=loans, fannie_performance=cured_history
    )
    report_df = default_rates.vintage_report(spark, staged_dir)
    assert collect_sorted_rows(
        report_df, "vintage", "default_rate", "credit_score", "score_high_1"
    ) == [(2006, 0.1, 775, approx(775 + 70.710678))]


def test_bucket_labels_repeat_unless_collapsed(spark):
    at_risk_df = spark.sql(
        """SELECT explode(array(711, 712)) AS credit_score, 79.99999999999999D AS ccltv, 35 AS dti, 5.8 AS sato,
        6.25 AS original_interest_rate, 'P' AS loan_purpose, 'R' AS channel, 0 AS defaulted, 10 AS previous_weight"""
    )
    labels = (710, 80, 33, Decimal("5.8"), "P", "R")
    assert (
        collect_sorted_rows(defaults.bucketed_default_rates(at_risk_df))
        == [(*labels, None, 10)] * 2
    )
    collapsed_df = defaults.bucketed_default_rates(at_risk_df, collapse=True)
    assert collect_sorted_rows(collapsed_df) == [(*labels, None, 20)]
    assert collect_sorted_rows(
        defaults.default_curve_by_fico(collapsed_df, min_balance=19)
    ) == [(710, 20, None, None, True)]
    assert collect_sorted_rows(
        defaults.default_curve_by_fico(collapsed_df, min_balance=20), "above_floor"
    ) == [(False,)]


def test_sellers_rank_by_default_rate_desc_nulls_first_then_by_name(spark):
    rows = [("b", 10, 5), ("a", 20, 10), ("safe", 30, 0), ("unknown", 0, 0)]
    sellers_df = create_small_dataframe(
        spark, rows, "name string, original_balance int, defaulted_balance int"
    )
    ranking_df = defaults.seller_ranking(
        sellers_df.selectExpr("*", "1 AS loan_count", "1 AS fico", "1 AS oltv"), 20
    )
    assert collect_sorted_rows(ranking_df, "ranking", "name", "above_floor") == [
        (1, "unknown", False),
        (2, "a", False),
        (3, "b", False),
        (4, "safe", True),
    ]


def test_msa_with_metropolitan_divisions(spark):
    common_fields = {
        "cbsa_code": 100,
        "cbsa_name": "Whole",
        "state_fips": 6,
        "state_abbreviation": "CA",
    }
    rows = [
        common_fields
        | {"msad_code": code, "msad_name": f"Part {code}", "county_fips": code - 100}
        for code in (101, 102)
    ]
    counties_df = spark.createDataFrame(make_arrow_table(layouts.MSA_COUNTIES, rows))
    assert collect_sorted_rows(geography.msa_names(counties_df)) == [
        (100, "Whole"),
        (101, "Part 101"),
        (102, "Part 102"),
    ]
    mapping = collect_sorted_rows(
        geography.msa_county_mapping(counties_df), "msa", "county_fips"
    )
    assert mapping == [(100, 1), (100, 2), (101, 1), (102, 2)]

    msa_rates_df = create_small_dataframe(
        spark,
        [(100, 0.5, 1), (102, 0.25, 1)],
        "msa bigint, default_rate double, balance int",
    )
    assert collect_sorted_rows(
        geography.county_map_json(
            geography.county_default_rates(msa_rates_df, counties_df)
        )
    ) == [
        ("ca", '[{"hc-key":"us-ca-002","value":0.25,"msa_name":"Part 102"}]'),
        ("fl", "[]"),
    ]


def test_map_json_values_use_plain_decimal_notation(spark):
    rates = [
        ("TX", 0.00005),
        ("CA", 0.12345),
        ("AK", 0.0),
        ("WY", None),
        ("FL", 1.0),
        (None, 0.5),
    ]
    state_rates_df = create_small_dataframe(
        spark, rates, "property_state string, default_rate double"
    )
    assert geography.state_map_json(state_rates_df).first().json_text == (
        '[{"hc-key":"us-ak","value":0},{"hc-key":"us-ca","value":0.1235},{"hc-key":"us-fl","value":1},'
        '{"hc-key":"us-tx","value":0.0001},{"hc-key":"us-wy"}]'
    )
    assert (
        geography.state_map_json(state_rates_df.where("false")).first().json_text
        == "[]"
    )


def test_spells_end_by_cure_gap_or_termination(spark, tmp_path):
    history_rows = [
        *history("A", "2009-01", dq_status="012011"),
        *history("A", "2009-08", dq_status="30", zero_balance_code=[None, "01"]),
    ]
    staged_dir = write_staged(
        tmp_path, fannie_acquisitions=[LOAN_A], fannie_performance=history_rows
    )
    spells_df = performance.delinquency_spells(spark, staged_dir)
    assert collect_sorted_rows(
        spells_df, "start_date", "months", "worst_status", "outcome"
    ) == [
        (month("2009-02"), 2, 2, "cured"),
        (month("2009-05"), 2, 1, "open"),
        (month("2009-08"), 1, 3, "terminated"),
    ]


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "'A' AS loan_sequence_number", "0 AS agency_id", "id AS record_id", "1 AS date"
    )
    sample = collect_sorted_rows(defaults.sample_exposures(df), "record_id")
    assert sample == collect_sorted_rows(
        defaults.sample_exposures(df.repartition(5)), "record_id"
    )
    assert sample != collect_sorted_rows(
        defaults.sample_exposures(df, seed=1), "record_id"
    )
