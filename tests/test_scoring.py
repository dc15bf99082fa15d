"""Tests for scoring and stress testing a synthetic loan book with a hand-specified model."""

import json
import math
from dataclasses import asdict, replace

import pyarrow.parquet as pq
import pytest
from pytest import approx

from lienbook.cli import main
from lienbook.models.cox import CoxModel
from lienbook.models.default_hazard import TERMS
from lienbook.models.newton import CONVERGED
from lienbook.models.severity import fit_least_squares
from lienbook.queries.catalog import QUERIES
from lienbook.session import create_small_dataframe
from tests.support import (
    run_queries_concurrently,
    history,
    month,
    collect_sorted_rows,
    write_staged,
)

# The monthly default rate is 10% of the balance at an LTV of 40; the hazard doubles with every additional 40 points.
MODEL = CoxModel(
    terms=list(TERMS),
    means=[40.0] * 6,
    row_count=2,
    events=1,
    status=CONVERGED,
    coefficients=[math.log(2) / 40 if term == "ccltv" else 0.0 for term in TERMS],
    log_event_rate=math.log(-math.log(0.9)),
)


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    loan_terms = {
        "original_upb": 200,
        "original_ltv": 80,
        "credit_score": 700,
        "dti": 30,
        "original_interest_rate": 12,
    }
    loan_terms |= {
        "first_payment_date": "11/2011",
        "channel": "R",
        "property_state": "CA",
    }
    purposes = {
        "live": "P",
        "vague": "U",
        "ended": "P",
        "defaulted": "P",
        "silent": "P",
    }
    return write_staged(
        tmp_path_factory.mktemp("book"),
        fannie_acquisitions=[
            loan_terms
            | {"loan_sequence_number": number, "loan_purpose": purposes[number]}
            for number in purposes
        ],
        fannie_performance=[
            *history("live", "2011-12", zero_balance_code=["01"]),
            *history(
                "live",
                "2011-12",
                current_upb=[100],
                current_interest_rate=[12],
                rmm=[1],
            ),
            *history("live", "2012-01", current_upb=[9], dq_status="2"),
            *history("vague", "2011-12", current_interest_rate=[12], rmm=[1]),
            *history("ended", "2011-12", zero_balance_code=["01"]),
            *history("defaulted", "2011-12", dq_status="2"),
            *history("silent", "2011-11", dq_status="0"),
        ],
        hpi_state=[
            {"state": "CA", "yr": year, "qtr": quarter, "index_nsa": 100}
            for year, quarter in [(2011, 1), (2012, 1)]
        ],
        mortgage_rates=[{"rate_month": month("2011-09"), "zero_point_rate_30_year": 5}],
    )


@pytest.fixture
def model_file(spark, tmp_path):
    MODEL.save(spark, f"{tmp_path}/model.json")
    return f"{tmp_path}/model.json"


def test_scores_outstanding_loans_and_logs_unscored_count(
    book, model_file, tmp_path, caplog
):
    main(["score", model_file, book, "2011-12-01", f"{tmp_path}/scores"])
    assert collect_sorted_rows(pq.read_table(tmp_path / "scores")) == [
        (0, "live", 100, approx(40), approx(1), approx(1 - 0.9**12)),
        (0, "vague", 200, approx(80), None, None),
    ]
    assert "1 of the 2 loans" in caplog.text


def test_halving_house_prices_doubles_hazard_on_final_payment(
    book, model_file, tmp_path
):
    scenario_args = ["--price-falls", "0", "50", "--months", "2", "--severity", "0.5"]
    main(
        ["stress", model_file, book, "2011-12-01", f"{tmp_path}/flows", *scenario_args]
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "flows")) == [
        approx((0, 1, 100, 10, 0.9, 90, 0, 5)),
        (0, 2, 0, 0, 0, 0, 0, 0),
        approx((50, 1, 100, 19, 0.81, 81, 0, 9.5)),
        (50, 2, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "content, message",
    [
        (None, "no saved model"),
        # Deliberately corrupted model files.
        ('{"terms": [', "cannot be read"),
        ("[1, 2]", "cannot be read"),
        (
            json.dumps(asdict(replace(MODEL, coefficients=[1.0]))),
            "lacks a mean or a coefficient",
        ),
        (json.dumps(asdict(replace(MODEL, log_event_rate=None))), "training rate"),
    ],
)
def test_missing_or_invalid_model_is_rejected(spark, book, tmp_path, content, message):
    if content:
        (tmp_path / "model.json").write_text(content)
    with pytest.raises(SystemExit, match=message):
        main(
            [
                "score",
                f"{tmp_path}/model.json",
                book,
                "2011-12-01",
                f"{tmp_path}/scores",
            ]
        )
    assert not (tmp_path / "scores").exists()


def test_empty_book_produces_no_scores_cash_flows_or_coefficients(spark, tmp_path):
    queries = {
        name: QUERIES[name]
        for name in ("score_live_book", "stress_cash_flows", "loss_severity_fit")
    }
    scores, cash_flows, fit = (
        future.result()
        for future in run_queries_concurrently(
            spark, queries, write_staged(tmp_path), {}
        ).values()
    )
    assert scores.num_rows == 0
    assert (
        collect_sorted_rows(cash_flows, "opening_balance", "loss") == [(0, None)] * 240
    )
    assert collect_sorted_rows(fit, "coefficient", "loans") == [(None, 0)] * 5


@pytest.mark.parametrize("second_term", ["0.1", "3 * x + 0.1"])
def test_constant_or_collinear_term_yields_null_coefficients(spark, second_term):
    df = create_small_dataframe(
        spark, [(x / 7, x**2) for x in range(9)], "x double, y int"
    )
    fit = fit_least_squares(df.selectExpr("*", f"{second_term} AS z"), ["x", "z"], "y")
    assert collect_sorted_rows(fit, "coefficient", "row_count") == [(None, 9)] * 3
