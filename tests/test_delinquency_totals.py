import re

from lienbook.streaming.months import MonthlyDelinquency
from tests.support import month, collect_sorted_rows
from tests.test_plans import capture_physical_plans


def test_month_with_few_stored_reports_uses_one_shuffle_and_no_filter(spark, tmp_path):
    job = MonthlyDelinquency(spark, str(tmp_path))
    reports = spark.range(200).selectExpr(
        "string(id % 100) AS loan_sequence_number",
        "0 AS agency_id",
        "add_months('2009-12-01', int(id % 2)) AS reporting_period",
        "string(NULL) AS raw_dq_status",
        "CAST(2 AS decimal(14,2)) AS current_upb",
        "id % 10 = 0 AS is_serious",
    )
    job.process(reports.where("length(loan_sequence_number) = 1"), 0)
    plans = capture_physical_plans(spark, lambda: job.process(reports, 1))
    [write_plan] = [
        plan
        for plan in plans
        if re.search(r"InsertIntoHadoopFsRelationCommand \S*/reports/", plan)
    ]
    assert len(re.findall("Exchange ", write_plan)) == 1
    assert collect_sorted_rows(job.read()) == [
        (0, month("2009-12"), 50, 10, 100, 20),
        (0, month("2010-01"), 50, 0, 100, 0),
    ]
