"""Tests that a load distributes monthly rows evenly across tasks, regardless of batch size."""

import re

import pyarrow.parquet as pq
import pytest

from lienbook.agencies import AGENCIES
from lienbook.operators.skew import TASK_ROWS_SETTING
from lienbook.plans.book import StagedBook
from lienbook.plans.load import Release, create_from_staged, populate
from lienbook.session import configured
from tests.support import assert_frames_equal, history, write_staged
from tests.test_plans import capture_physical_plans


@pytest.mark.parametrize("agency", AGENCIES, ids=lambda agency: agency.name)
def test_large_batch_is_split_into_bounded_partitions_in_one_shuffle(
    spark, tmp_path, agency
):
    loans = [
        {"loan_sequence_number": f"{n:012d}", "batch": "2006Q1" if n > 20 else "2006Q2"}
        for n in range(2000)
    ]
    monthly_rows = [
        row | loan
        for loan in loans
        for row in history("", "2009-11", current_upb=[3, 2, 1])
    ]
    staged_dir = write_staged(
        tmp_path / "staged",
        **{agency.loan_table: loans, agency.history_table: monthly_rows},
    )
    book = StagedBook(spark, staged_dir, [agency])
    warehouse = create_from_staged(book, f"{tmp_path}/warehouse")
    with configured(spark, {TASK_ROWS_SETTING: "500"}):
        plans = capture_physical_plans(
            spark, lambda: populate(warehouse, Release.of(book))
        )

    files = (tmp_path / "warehouse/monthly_observations").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 650
    [monthly_plan] = [
        plan
        for plan in plans
        if agency.history_table in plan and "/monthly_observations/" in plan
    ]
    assert len(re.findall(r"\bExchange ", monthly_plan)) == 2
    expected = book.table("monthly_observations")
    assert_frames_equal(
        warehouse.table("monthly_observations").select(*expected.columns), expected
    )
