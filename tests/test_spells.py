import re

import pytest

from lienbook.agencies import AGENCIES, FREDDIE
from lienbook.operators.delinquency import delinquency_spells
from lienbook.plans.book import LoanDetailLevel, StagedBook
from lienbook.session import configured
from tests.support import SMALL_TASKS_CONF, assert_frames_equal, get_physical_plan


@pytest.mark.parametrize(
    "agencies", [AGENCIES, [FREDDIE]], ids=["both agencies", "one agency"]
)
def test_large_history_is_shuffled_once_into_bounded_partitions(
    spark, sample_book, agencies
):
    book = StagedBook(spark, sample_book, agencies)
    loans = book.loans(detail=LoanDetailLevel.TERMS)
    with configured(spark, SMALL_TASKS_CONF):
        spells = delinquency_spells(book.reports(loans, repeats=False))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", get_physical_plan(spells)
    )
    history_partitions, loan_partitions, _ = map(int, partition_counts)
    assert (
        history_partitions == loan_partitions
        and book.history.count() / history_partitions < 5000
    )
    assert_frames_equal(spells, delinquency_spells(book.reports(loans, repeats=False)))
