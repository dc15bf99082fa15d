from itertools import product

from lienbook.agencies import LOAN_KEY
from lienbook.operators.skew import HotKeys
from lienbook.plans.book import LoanDetailLevel, StagedBook
from tests.support import history, collect_sorted_rows, write_staged


def make_staged_book(spark, staged_dir, reports):
    loans = [{"loan_sequence_number": "A"}]
    return StagedBook(
        spark,
        write_staged(staged_dir, fannie_acquisitions=loans, fannie_performance=reports),
    )


def test_monthly_counters_are_encoded_as_constants_before_shuffle(
    spark, tmp_path, monkeypatch
):
    book = make_staged_book(
        spark, tmp_path, history("A", "2009-01", rmm=[360, 359, 358])
    )
    shuffle_inputs = []
    original_split = HotKeys.split
    monkeypatch.setattr(
        HotKeys,
        "split",
        lambda self, df: shuffle_inputs.append(df) or original_split(self, df),
    )
    book.panel(book.loans(detail=LoanDetailLevel.TERMS))
    assert (
        len(set(collect_sorted_rows(*shuffle_inputs, *LOAN_KEY, "loan_age", "rmm")))
        == 1
    )


def test_loan_age_and_remaining_term_round_trip_through_shuffle(spark, tmp_path):
    ages, terms = zip(
        *product([None, -(2**31), -1, 0, 2**31 - 1], repeat=2), strict=True
    )
    book = make_staged_book(
        spark, tmp_path, history("A", "2009-01", loan_age=ages, rmm=terms)
    )
    loans = book.loans(detail=LoanDetailLevel.TERMS)
    columns = ["record_id", "loan_age", "rmm"]
    expected = collect_sorted_rows(book.history, *columns)
    assert (
        collect_sorted_rows(book.panel(loans), *columns)
        == collect_sorted_rows(book.reports(loans), *columns)
        == expected
    )
