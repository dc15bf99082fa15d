import re

from lienbook.plans.book import StagedBook
from lienbook.queries.warehouse import history_coverage_audit
from lienbook.session import configured
from tests.support import SMALL_TASKS_CONF, assert_frames_equal, get_physical_plan


def test_audit_scales_partitions_with_row_count_and_avoids_grouping_by_month(
    spark, sample_book
):
    expected = history_coverage_audit(spark, sample_book).toArrow()
    with configured(spark, SMALL_TASKS_CONF):
        audit_df = history_coverage_audit(spark, sample_book)
    plan = get_physical_plan(audit_df)
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*\bdate#", plan)
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(loan_sequence_number#\d+, (\d+)\)", plan
    )
    assert StagedBook(spark, sample_book).history.count() / int(num_partitions) < 5000
    assert_frames_equal(audit_df, expected)
