import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from lienbook.models import cox_reports, newton
from lienbook.models.cox import (
    TOO_FEW_EVENTS,
    CoxModel,
    fit_cox,
    fit_cox_by,
    tie_quadrature,
)
from lienbook.models.scorecard import fit_logistic_regression
from lienbook.models.tails import chi_square_p_value, normal_p_value
from lienbook.operators.quantiles import approx_ranges, exact_ranges
from lienbook.session import create_small_dataframe
from tests import brute_force
from tests.support import collect_sorted_rows


def make_single_age_df(spark, rows):
    return create_small_dataframe(spark, rows, "x double, defaulted int").selectExpr(
        "*", "1 AS loan_age", "2 * x AS twice"
    )


def test_cox_fit_matches_closed_form_solution(spark, tmp_path):
    df = make_single_age_df(spark, [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)])
    fit_cox(df, ["x"]).save(spark, f"{tmp_path}/model.json")
    model = CoxModel.load(spark, f"{tmp_path}/model.json")

    # Breslow's method for ties would give ln 1.5 instead.
    assert model.coefficients == approx([math.log(2.5) / 2])
    assert (model.null_log_likelihood, model.log_likelihood) == approx(
        (-2.995732, -2.943746)
    )
    scored_df = cox_reports.with_risk(df, model, ["x"])
    assert collect_sorted_rows(cox_reports.concordance(scored_df)) == [
        (6, 2, 1, 3, approx(3.5 / 6))
    ]


def test_cohorts_with_many_ties_match_brute_force_fit(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "cohort": rng.integers(2, size=6000),
            "loan_age": rng.integers(-1, 3, size=6000),
        }
    )
    pdf = pdf.assign(
        score=rng.normal(700, 50, 6000), rare=(rng.random(6000) < 0.02).astype(int)
    )
    default_probability = 0.1 * np.exp(
        (700 - pdf.score) / 100 * (1 + pdf.cohort) + 2 * pdf.rare
    )
    pdf["defaulted"] = (
        (rng.random(6000) < default_probability) | (pdf.loan_age == -1)
    ).astype(int)

    models = fit_cox_by(spark.createDataFrame(pdf), ["score", "rare"], F.col("cohort"))
    for cohort, cohort_pdf in pdf.groupby("cohort"):
        _, coefficients, std_errors = zip(*models[cohort].estimates(), strict=True)
        np.testing.assert_allclose(
            [coefficients, std_errors],
            brute_force.cox(cohort_pdf, ["score", "rare"]),
            rtol=1e-7,
        )


def test_cox_fit_and_reports_are_numerically_stable_with_extreme_outlier(spark):
    rng = np.random.default_rng(4)
    clean_pdf = pd.DataFrame(
        {"loan_age": rng.integers(8, size=3000), "ltv": rng.normal(90, 20, 3000)}
    )
    clean_pdf["dti"] = rng.normal(35, 10, 3000)
    clean_pdf["defaulted"] = (
        rng.random(3000) < 0.03 * np.exp((clean_pdf.ltv - 90) / 40)
    ) & (clean_pdf.loan_age > 0)
    outliers = {
        "the only default of its age": (0, 9e4, 35, True),
        "the same, far further out": (0, 9e10, 35, True),
        "one of several defaults": (1, 9e4, 35, True),
        "a survivor": (1, 9e4, 35, False),
        "a survivor on the safe side": (1, -9e8, 35, False),
        "a survivor at an age without defaults": (0, 9e8, 35, False),
    }
    cases = {
        name: pd.concat([clean_pdf, pd.DataFrame([row], columns=clean_pdf.columns)])
        for name, row in outliers.items()
    }
    pdf = pd.concat(case.assign(case=name) for name, case in cases.items()).astype(
        {"defaulted": int}
    )
    df = spark.createDataFrame(pdf)
    models = fit_cox_by(df, ["ltv", "dti"], F.col("case"))
    for name, case in cases.items():
        _, coefficients, std_errors = zip(*models[name].estimates(), strict=True)
        assert models[name].fitted, name
        np.testing.assert_allclose(
            [coefficients, std_errors], brute_force.cox(case, ["ltv", "dti"]), rtol=1e-5
        )

    name = "the only default of its age"
    scored_df = cox_reports.with_risk(
        df.where(F.col("case") == name), models[name], ["ltv", "dti"]
    )
    assert collect_sorted_rows(
        cox_reports.excess_events(scored_df, "case"), "actual_to_expected"
    ) == [(approx(1),)]
    assert all(
        0 <= survival <= 1
        for (survival,) in collect_sorted_rows(
            cox_reports.baseline_hazard(scored_df), "survival"
        )
    )


def test_concordance_ranks_risks_that_overflow_a_double(spark):
    model = CoxModel(["x"], [0.0], 2, 1, newton.CONVERGED, coefficients=[1.0])
    scored_df = cox_reports.with_risk(
        make_single_age_df(spark, [(2000, 1), (1000, 0)]), model, ["x"]
    )
    assert collect_sorted_rows(
        cox_reports.concordance(scored_df), "concordant", "tied"
    ) == [(1, 0)]


def test_cox_fit_respects_max_steps(spark):
    df = make_single_age_df(spark, [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)])
    assert fit_cox(df, ["x"], max_steps=1).status == newton.NOT_CONVERGED


@pytest.mark.parametrize(
    ("rows", "terms", "status"),
    [
        ([], ["x"], TOO_FEW_EVENTS),
        ([(0, 0), (1, 0)], ["x"], TOO_FEW_EVENTS),
        ([(0.1, 1), (0.1, 0), (0.1, 0)], ["x"], newton.SINGULAR),
        ([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], ["x", "twice"], newton.SINGULAR),
        ([(1, 1), (0, 0), (0, 0)], ["x"], newton.NOT_CONVERGED),
    ],
)
def test_cox_fit_without_unique_mle_reports_failure_status(
    spark, caplog, rows, terms, status
):
    model = fit_cox(make_single_age_df(spark, rows), terms)
    assert model.status == status
    assert status in caplog.text
    assert collect_sorted_rows(
        cox_reports.coefficient_table(spark, model), "coefficient"
    ) == [(None,)] * len(terms)
    assert (
        collect_sorted_rows(
            cox_reports.model_tests(spark, model), "statistic", "row_count"
        )
        == [(None, len(rows))] * 3
    )


def test_newton_halves_step_on_overshoot():
    def evaluate(points):
        [offset] = points["only"] - 3
        norm = math.hypot(1, offset)
        return {
            "only": newton.Likelihood(
                -norm, np.array([-offset / norm]), np.array([[norm**-3]])
            )
        }

    result = newton.maximize(evaluate, ["only"], 1)["only"]
    assert (result.status, *result.point) == (newton.CONVERGED, approx(3))


def test_newton_detects_divergence_at_large_log_likelihood_magnitude():
    def evaluate(points):
        gradient = math.exp(-points["only"][0])
        return {
            "only": newton.Likelihood(
                -1e11 - gradient, np.array([gradient]), np.array([[gradient]])
            )
        }

    assert newton.maximize(evaluate, ["only"], 1)["only"].status == newton.NOT_CONVERGED


@pytest.mark.parametrize("count", [1, 32, 33, 97, 1_000_003])
@pytest.mark.parametrize("event_share", [0.001, 0.5, 1.0])
def test_tie_quadrature_matches_exact_sum(count, event_share):
    ranks, weights = tie_quadrature(count)
    assert len(ranks) < 300
    for term in (np.log, np.reciprocal, lambda x: x**-2.0):
        exact_sum = term(1 - event_share * np.arange(count) / count).sum()
        assert weights @ term(1 - event_share * ranks / count) == approx(
            exact_sum, rel=1e-11
        )


def test_baseline_hazard_counts_ties_across_multiple_blocks(spark):
    scored_df = spark.range(300_000).selectExpr(
        "7 AS loan_age", "1D AS risk", "int(id <= 200000) AS defaulted"
    )
    [(hazard,)] = collect_sorted_rows(cox_reports.baseline_hazard(scored_df), "hazard")
    assert hazard == approx((1 / (300_000 - np.arange(200_001))).sum(), rel=1e-10)


def test_p_values_at_tabulated_critical_values():
    assert normal_p_value(-1.959964) == approx(0.05)
    for dof, critical_value in {
        1: 3.841459,
        2: 5.991465,
        3: 7.814728,
        6: 12.591587,
    }.items():
        assert chi_square_p_value(critical_value, dof) == approx(0.05)
    assert (
        chi_square_p_value(0, 6),
        chi_square_p_value(1e9, 6),
        normal_p_value(50),
    ) == (1, 1e-16, 1e-16)


def test_logistic_regression_reproduces_group_rates(spark):
    df = make_single_age_df(spark, [(0, 1), (0, 0), (0, 0), (0, 0), (1, 1), (1, 0)])
    probability = fit_logistic_regression(df, ["x"], "defaulted")
    assert collect_sorted_rows(df.select("x", probability).distinct()) == [
        (0, approx(0.25)),
        (1, approx(0.5)),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, 0), (1, 0)], [(0, 0), (1, 1)]],
    ids=["empty", "no defaults", "separable"],
)
def test_logistic_regression_without_mle_returns_null(spark, rows):
    assert (
        spark.range(1)
        .select(
            fit_logistic_regression(make_single_age_df(spark, rows), ["x"], "defaulted")
        )
        .first()[0]
        is None
    )


@pytest.mark.parametrize("count", [1, 2, 51, 60_000])
def test_exact_ranges_match_numpy(spark, count):
    rng = np.random.default_rng(count)
    pdf = pd.DataFrame(
        {"smooth": rng.lognormal(size=count), "tied": rng.integers(-3, 4, size=count)}
    )
    df = spark.createDataFrame(pdf).unionByName(
        spark.sql("SELECT double(NULL) AS smooth, NULL AS tied")
    )
    assert collect_sorted_rows(exact_ranges(df, list(pdf))) == [
        (
            name,
            count,
            *map(approx, np.quantile(column, [0.02, 0.98])),
            approx(column.mean()),
        )
        for name, column in pdf.items()
    ]


def test_ranges_are_null_for_empty_input(spark):
    assert collect_sorted_rows(exact_ranges(spark.range(0), ["id"])) == [
        ("id", 0, None, None, None)
    ]
    assert collect_sorted_rows(approx_ranges(spark.range(0), ["id"])) == [
        ("id", 0, None, None)
    ]
