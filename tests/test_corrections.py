import re

import pytest

from lienbook.operators.skew import TASK_ROWS_SETTING
from lienbook.plans.corrections import open_corrected_history, merge_corrections
from lienbook.session import configured
from tests.support import collect_sorted_rows
from tests.test_plans import capture_physical_plans


def reports(spark, loan_number_expr):
    """Build two years of reports with at least three records per loan and month. The last third are the latest."""
    return spark.range(3 * 1200).selectExpr(
        "0 AS agency_id",
        f"string({loan_number_expr}) AS loan_sequence_number",
        "add_months('2009-01-01', int(id % 24)) AS reporting_period",
        "id AS record_id",
        "CAST(id AS decimal(14,2)) AS current_upb",
        "'0' AS dq_status",
        "string(NULL) AS zero_balance_code",
        "'2006Q1' AS batch",
    )


def test_incremental_merge_and_write_use_one_shuffle(spark, tmp_path):
    table = open_corrected_history(spark, str(tmp_path))
    reports_df = reports(spark, "id % 1200 DIV 24")
    with configured(spark, {TASK_ROWS_SETTING: "300"}):
        merge_corrections(table, reports_df.where("record_id % 7 > 2"))
        plans = capture_physical_plans(
            spark,
            lambda: merge_corrections(table, reports_df.where("record_id % 7 <= 4")),
        )
    [write_plan] = [plan for plan in plans if "InsertIntoHadoopFsRelation" in plan]
    assert len(re.findall(r"\bExchange ", write_plan)) == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        reports_df.where("record_id >= 2400")
    )


@pytest.mark.usefixtures("hot_keys")
def test_merge_keeps_latest_records_for_hot_key(spark, tmp_path):
    table = open_corrected_history(spark, str(tmp_path))
    reports_df = reports(spark, "greatest(id % 1200 DIV 24, 40)")
    for predicate in ("record_id % 7 > 2", "record_id % 7 <= 2"):
        merge_corrections(table, reports_df.where(predicate))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        reports_df.where("record_id >= 2400 + 40 * 24")
    )
