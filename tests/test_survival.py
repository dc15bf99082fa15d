import re

from lienbook.operators.seasoning import default_survival_curves
from lienbook.session import create_small_dataframe
from tests.support import get_physical_plan, month, collect_sorted_rows

PANEL_SCHEMA = "agency_id int, loan_sequence_number string, credit_score int, loan_age int, date date, first_serious_dq_date date"


def test_counts_each_age_once_per_loan_without_grouping_by_loan_and_age(spark):
    ages = [-(2**31), -65, -1, 0, 63, 64, 2**31 - 1]
    rows = [(0, "A", 700, age, month("2009-01"), None) for age in ages * 2]
    rows += [
        (0, "B", 710, 62 + offset, month(f"2009-0{offset + 1}"), month("2009-02"))
        for offset in range(3)
    ]
    curves_df = default_survival_curves(
        create_small_dataframe(spark, rows, PANEL_SCHEMA)
    )
    assert not re.search(
        r"Aggregate\(keys?=\[[^\]]*loan_sequence_number[^\]]*loan_age#",
        get_physical_plan(curves_df),
    )
    expected = sorted(
        [(62, 1, 0), (63, 2, 1), *[(age, 1, 0) for age in ages if age != 63]]
    )
    assert collect_sorted_rows(curves_df, "loan_age", "at_risk", "defaults") == expected
