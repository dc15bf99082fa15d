"""Test the performance reports on a small loan book against hand-calculated results.

Fannie loans: P prepays in its third month. D becomes delinquent, is modified, and ends in an REO sale. H refinances P,
and N has no history. Freddie loan F has a one-month reporting gap, then defaults and ends in a short sale.
"""

from decimal import Decimal

import pytest
from pytest import approx

from lienbook.queries import performance
from lienbook.queries.catalog import QUERIES
from tests.support import (
    run_queries_concurrently,
    history,
    month,
    collect_sorted_rows,
    write_staged,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    month(f"2009-0{number}") for number in range(1, 6)
)


def make_fannie_loan(loan_number, amount, rate, ltv, **overrides):
    default_fields = {
        "first_payment_date": "11/2008",
        "original_loan_term": 360,
        "credit_score": 700,
        "property_state": "CA",
    }
    loan_terms = {
        "original_upb": amount,
        "original_interest_rate": rate,
        "original_ltv": ltv,
    }
    return {
        "loan_sequence_number": loan_number,
        **default_fields,
        **loan_terms,
        **overrides,
    }


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    reo_sale = {
        "zero_balance_date": "5/2009",
        "net_sale_proceeds": 120,
        "foreclosure_costs": 10,
        "associated_taxes": 6,
    }
    short_sale = {
        "zero_balance_effective_date": 200904,
        "net_sales_proceeds": "200",
        "expenses": -30,
    }
    staged_dir = write_staged(
        tmp_path_factory.mktemp("small"),
        fannie_acquisitions=[
            make_fannie_loan("P", 100, 6.0, 40),
            *[make_fannie_loan("D", 200, 4.9, 80)] * 2,
            make_fannie_loan("N", 100, 5.0, 80),
            make_fannie_loan(
                "H", 95, 4.5, 110, first_payment_date="4/2012", batch="HARP"
            ),
        ],
        fannie_harp_mapping=[
            {
                "pre_harp_loan_sequence_number": "P",
                "post_harp_loan_sequence_number": "H",
            }
        ],
        fannie_performance=[
            *history(
                "P",
                "2009-01",
                current_upb=[90, 80],
                dq_status="00",
                servicer_name=["Old", None],
            ),
            *history(
                "P",
                "2009-03",
                current_upb=[70],
                dq_status="0",
                servicer_name=["New"],
                zero_balance_code=["01"],
            ),
            *history(
                "D",
                "2009-01",
                current_upb=[200] * 3,
                dq_status="012",
                servicer_name=["Old", "New", "new"],
            ),
            *history(
                "D", "2009-04", current_upb=[200], dq_status="3", modification_flag="Y"
            ),
            history(
                "D",
                "2009-05",
                current_upb=[192],
                dq_status="4",
                zero_balance_code=["09"],
            )[0]
            | reo_sale,
            *history("orphan", "2009-02", dq_status="0"),
            *history("orphan", "2009-01", dq_status="00"),
        ],
        freddie_originations=[
            {
                "loan_sequence_number": "F",
                "original_upb": 400,
                "first_payment_date": 200901,
            }
        ],
        freddie_performance=[
            *history("F", "2009-01", current_upb=[400], dq_status="0"),
            *history(
                "F", "2009-03", current_upb=[340], dq_status="2", modification_flag="Y"
            ),
            history(
                "F",
                "2009-04",
                current_upb=[0],
                dq_status=["XX"],
                zero_balance_code=["03"],
            )[0]
            | short_sale,
        ],
        # House prices halve between origination in September 2008 and the end of that year, then stay flat.
        hpi_state=[
            {"state": "CA", "yr": year, "qtr": quarter, "index_nsa": hpi}
            for year, quarter, hpi in [(2008, 3, 200), (2008, 4, 100), (2009, 2, 100)]
        ],
        mortgage_rates=[{"rate_month": MARCH, "zero_point_rate_30_year": 5.0}],
    )
    query_names = [
        name
        for name, query in QUERIES.items()
        if query.__module__ == performance.__name__
    ]
    query_names += [
        "history_coverage_audit",
        "cumulative_default_curves",
        "default_survival_curves",
        "default_resolutions",
    ]
    futures = run_queries_concurrently(
        spark,
        {name: QUERIES[name] for name in query_names if "approx" not in name},
        staged_dir,
        {},
    )
    return lambda name, *columns: collect_sorted_rows(futures[name].result(), *columns)


def test_loss_severity(answer):
    assert answer("loss_severity") == [
        (0, 2008, 9, 1, 192, 16, 120, 88 / 192),
        (1, 2009, 3, 1, 340, 30, 200, 0.5),
    ]


def test_roll_rates_exclude_transitions_across_reporting_gaps(answer):
    assert answer("delinquency_roll_rates") == [
        (2009, "30", "60", 1, 200, 1, 1),
        (2009, "60", "90+", 1, 200, 1 / 2, approx(200 / 540)),
        (2009, "60", "ended", 1, 340, 1 / 2, approx(340 / 540)),
        (2009, "90+", "ended", 1, 200, 1, 1),
        (2009, "current", "30", 1, 200, 1 / 3, approx(200 / 370)),
        (2009, "current", "current", 1, 90, 1 / 3, approx(90 / 370)),
        (2009, "current", "prepaid", 1, 80, 1 / 3, approx(80 / 370)),
    ]


def test_roll_rate_projection(answer):
    projections = {
        (state, horizon): probabilities
        for _, state, horizon, *probabilities in answer("roll_rate_projection")
    }
    assert len(projections) == 4 * 36
    assert projections["current", 2] == approx([1 / 9, 1 / 9, 1 / 3, 0, 4 / 9, 0])
    assert projections["30", 2] == approx([0, 0, 0, 1 / 2, 0, 1 / 2])
    assert projections["current", 36] == approx([0, 0, 0, 0, 1 / 2, 1 / 2], abs=1e-12)


def test_delinquency_spells(answer):
    assert answer("delinquency_spells") == [
        (0, "D", FEBRUARY, MAY, 4, 4, "terminated"),
        (1, "F", MARCH, MARCH, 1, 2, "terminated"),
    ]


def test_history_coverage_audit(answer):
    assert answer("history_coverage_audit") == [
        (0, "2006Q1", 3, 1, 0, 11, 3, 1, 1),
        (0, "HARP", 1, 1, 0, 0, 0, 0, 0),
        (1, "2006Q1", 1, 0, 1, 3, 0, 0, 0),
    ]


def test_redefault_is_counted_only_after_modification(answer):
    assert answer("modification_redefaults") == [(0, 2009, 1, 1, 1), (1, 2009, 1, 0, 0)]


def test_servicing_transfers_ignore_nulls_and_are_case_sensitive(answer):
    assert answer("servicing_transfers") == [
        (2009, "New", "new", 1, 1, 200),
        (2009, "Old", "New", 2, 2, 270),
    ]


def test_harp_refinance_outcomes(answer):
    assert answer("harp_refinance_outcomes") == [
        (0, "H", "P", True, 2008, 1, Decimal("-1.5"), 70, -5, False)
    ]


def test_negative_equity_counts_active_loans_only(answer):
    assert answer("negative_equity_by_state") == [
        (
            "CA",
            JANUARY,
            2,
            1,
            290,
            approx(200 / 290),
            approx((72 * 90 + 160 * 200) / 290),
        ),
        (
            "CA",
            FEBRUARY,
            2,
            1,
            280,
            approx(200 / 280),
            approx((64 * 80 + 160 * 200) / 280),
        ),
        ("CA", MARCH, 1, 1, 200, 1, approx(160)),
        ("CA", APRIL, 1, 1, 200, 1, approx(160)),
    ]


def test_cumulative_default_curves(answer):
    assert answer("cumulative_default_curves") == [
        *[(2008, age, 0, 0, 0) for age in range(4)],
        (2008, 4, 1, 200, 0.5),
        *[(2009, age, 0, 0, 0) for age in range(2)],
        (2009, 2, 1, 400, 1),
        (2012, 0, 0, 0, 0),
    ]


def test_survival_curves_exclude_months_after_default(answer):
    assert answer("default_survival_curves") == [
        (None, 1, 1, 0, 1),
        (None, 3, 1, 1, 0),
        (700, 1, 2, 0, 1),
        (700, 2, 2, 0, 1),
        (700, 3, 2, 1, 0.5),
    ]


def test_default_resolutions(answer):
    assert answer("default_resolutions") == [
        (2008, "liquidated", 1, 200, 2, 1),
        (2009, "liquidated", 1, 400, 1, 1),
    ]


def test_prepayment_speeds_are_weighted_by_previous_month_balance(answer):
    speeds = {
        (agency_id, date): metrics
        for agency_id, _, date, *metrics in answer("prepayment_speeds")
    }
    assert len(speeds) == 8
    assert speeds[0, JANUARY] == [300, 0, 0, 0]
    assert speeds[0, MARCH] == [
        280,
        80,
        approx(2 / 7),
        approx(100 * (1 - (5 / 7) ** 12)),
    ]
    assert speeds[1, MARCH] == [400, 0, 0, 0]


def test_rate_incentives_round_down(answer):
    assert answer("prepayment_by_rate_incentive") == [
        (2009, None, 9, 190 + 800 + 1140, 0, 0),
        (2009, Decimal("-0.5"), 1, 200, 0, 0),
        (2009, Decimal("1.0"), 1, 80, 80, 100),
    ]
