"""Expensive analysis steps return exact results without unnecessary sorts, aggregations or column reads."""

import math
import re
from itertools import product

import numpy as np
import pytest

from lienbook.models.cox_reports import concordance_by
from lienbook.operators.quantiles import exact_ranges
from lienbook.plans.analysis import analysis_tables
from lienbook.plans.book import StagedBook
from lienbook.session import create_small_dataframe
from tests.support import collect_sorted_rows
from tests.test_plans import capture_physical_plans


def count_pairs(spark, rows):
    scored_df = create_small_dataframe(
        spark,
        [(1, *row) for row in rows],
        "loan_age int, log_risk double, defaulted int",
    )
    return collect_sorted_rows(
        concordance_by(scored_df, "loan_age"), "pairs", "concordant", "tied"
    )


def count_pairs_brute_force(rows):
    pairs = list(
        product(
            *[
                [risk for risk, defaulted in rows if defaulted == label]
                for label in (1, 0)
            ]
        )
    )
    scored_pairs = [
        (event_risk, control_risk)
        for event_risk, control_risk in pairs
        if event_risk is not None
    ]
    concordant = sum(
        control_risk is None or event_risk > control_risk
        for event_risk, control_risk in scored_pairs
    )
    return [
        (
            len(pairs),
            concordant,
            sum(
                event_risk == control_risk for event_risk, control_risk in scored_pairs
            ),
        )
    ]


def test_large_risk_set_is_ranked_without_global_sort(spark, hot_keys):
    rows = [(n // 2 / 400 - 1, int(n % 7 == 0)) for n in range(1600)]
    actual = []
    plans = capture_physical_plans(
        spark, lambda: actual.extend(count_pairs(spark, rows))
    )
    assert actual == count_pairs_brute_force(rows)
    assert not any("rangepartitioning" in plan for plan in plans)


def test_clustered_extreme_and_null_risks_are_ranked_exactly(spark, hot_keys):
    risks = [
        None,
        -math.inf,
        -1e300,
        -17.0,
        -16.0,
        -0.0,
        16.0,
        17.0,
        1e300,
        math.inf,
        *[n / 1e9 for n in range(400)],
    ]
    rows = list(product(risks, (0, 1)))
    assert count_pairs(spark, rows) == count_pairs_brute_force(rows)


def test_both_quantiles_of_a_column_share_a_sketch(spark):
    df = spark.range(1000).selectExpr("id AS a", "-id * id AS b")
    actual = []
    plans = capture_physical_plans(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(exact_ranges(df, ["a", "b"]), "low", "high")
        ),
    )
    expected = [
        np.quantile(values, [0.02, 0.98])
        for values in (-(np.arange(1000) ** 2), np.arange(1000))
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))
    assert sum(plan.count("partial_percentile_approx") for plan in plans) == 2


def test_analysis_prunes_unused_outcome_columns(spark, sample_book):
    plans = capture_physical_plans(
        spark, lambda: analysis_tables(StagedBook(spark, sample_book))
    )
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"FileScan .*_performance.*", plan)
    ]
    assert scans and not any(
        "servicer_name" in scan or "zero_balance_date" in scan for scan in scans
    )
