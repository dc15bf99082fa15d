"""Tests that the cost of a load scales with its own size, regardless of the number of loads in the run."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from lienbook.agencies import FANNIE
from lienbook.plans.book import StagedBook
from lienbook.plans.load import KeyViolation, Release, create_from_staged, populate
from tests.support import history, collect_sorted_rows, write_staged
from tests.test_plans import capture_physical_plans


def make_staged_book(spark, base_dir, loan_batch_pairs):
    loans = [
        {"loan_sequence_number": number, "batch": batch}
        for number, batch in loan_batch_pairs
    ]
    monthly_rows = [
        row | loan
        for loan in loans
        for row in history("", "2009-11", current_upb=[3, 2, 1])
    ]
    staged_dir = write_staged(
        base_dir / "staged", fannie_acquisitions=loans, fannie_performance=monthly_rows
    )
    return StagedBook(spark, staged_dir, [FANNIE])


def test_condensed_history_is_clustered_by_batch(spark, tmp_path):
    book = make_staged_book(
        spark, tmp_path, [(f"{n:012d}", f"2006Q{n % 4 + 1}") for n in range(100)]
    )
    [file] = Release.of(book).condensed.inputFiles()
    batches = pq.read_table(urlparse(file).path)["batch"].to_pylist()
    assert batches == [f"2006Q{n // 25 + 1}" for n in range(100)]


def test_load_does_not_scan_loans_from_earlier_loads(spark, tmp_path):
    book = make_staged_book(
        spark, tmp_path, [("A", "2006Q1"), ("B", "2006Q2"), ("B", "2006Q2")]
    )
    warehouse = create_from_staged(book, f"{tmp_path}/warehouse")
    plans = capture_physical_plans(
        spark, lambda: populate(warehouse, Release.of(book), rows_per_load=1)
    )
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert scans and not any("warehouse/loans" in scan for scan in scans)
    assert collect_sorted_rows(
        warehouse.table("loans"), "loan_sequence_number", "batch"
    ) == [("A", "2006Q1"), ("B", "2006Q2")]
    assert warehouse.table("monthly_observations").count() == book.history.count() == 9


def test_duplicate_loan_across_loads_in_same_run_is_rejected(spark, tmp_path):
    book = make_staged_book(spark, tmp_path, [("A", "2006Q1"), ("A", "2006Q2")])
    warehouse = create_from_staged(book, f"{tmp_path}/warehouse")
    with pytest.raises(
        KeyViolation, match="loan A is already stored with batch 2006Q1"
    ):
        populate(warehouse, Release.of(book), rows_per_load=1)
    assert collect_sorted_rows(
        warehouse.table("loans"), "loan_sequence_number", "batch"
    ) == [("A", "2006Q1")]
