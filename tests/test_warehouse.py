"""Warehouse loads are atomic, idempotent and resumable, and corrected batches can be reloaded."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lienbook.agencies import FANNIE, LOAN_KEY
from lienbook.plans.analysis import prepare_analysis_tables
from lienbook.plans.book import LoanDetailLevel, StagedBook, StoredBook
from lienbook.plans.download import load_download
from lienbook.plans.load import (
    KeyViolation,
    Release,
    batch_summary,
    create_from_staged,
    populate,
)
from lienbook.session import create_small_dataframe
from lienbook.sources import layouts
from lienbook.storage import schemas
from lienbook.storage.scratch import materialize_to_scratch
from lienbook.storage.warehouse import Warehouse
from tests.support import (
    format_line,
    assert_frames_equal,
    collect_sorted_rows,
    write_download,
)

BATCHES = ["2005Q1", "2006Q1"]


@pytest.fixture(scope="module")
def book(spark, rough_book):
    return StagedBook(spark, rough_book)


@pytest.fixture(scope="module")
def release(book):
    return Release.of(book)


@pytest.fixture
def warehouse(book, tmp_path):
    return create_from_staged(book, f"{tmp_path}/warehouse")


@pytest.fixture(scope="module")
def loaded(book, release, tmp_path_factory):
    """Return a warehouse with two quarters per agency, loaded in a single run. Tests must not modify its tables."""
    warehouse = create_from_staged(book, str(tmp_path_factory.mktemp("loaded")))
    populate(warehouse, release, BATCHES)
    return warehouse


def assert_fact_tables_equal(actual, expected):
    for table_name in schemas.FACT_TABLES:
        assert_frames_equal(actual.table(table_name), expected.table(table_name))


def test_new_warehouse_has_all_tables_with_expected_schemas(spark, warehouse):
    for table_name, fields in schemas.TABLES.items():
        assert (
            fields.items()
            <= dict(
                spark.read.parquet(f"{warehouse.folder}/{table_name}").dtypes
            ).items()
        )
        assert warehouse.table(table_name).columns[: len(fields)] == list(fields)


def test_monthly_files_are_sorted_for_data_skipping_with_single_agency(
    spark, rough_book, warehouse
):
    populate(warehouse, Release.of(StagedBook(spark, rough_book, [FANNIE])), ["2006Q1"])
    [file] = Path(warehouse.folder).glob(
        "monthly_observations/*/*/batch=2006Q1/*.parquet"
    )
    sort_keys = [
        (row["date"].year, row["loan_id"], row["date"])
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_open_raises_if_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))


def test_stored_book_matches_staged_book_excluding_unmatched_history(
    spark, rough_book, warehouse, hot_keys
):
    staged_book = StagedBook(spark, rough_book)
    staged_book.history = materialize_to_scratch(
        staged_book.history.join(
            staged_book.loan_rows, [*LOAN_KEY, "batch"], "left_semi"
        ),
        "history",
    )
    populate(warehouse, Release.of(staged_book))
    create_from_staged(staged_book, warehouse.folder, ["raw_msa_county_mappings"])
    stored_book = StoredBook(warehouse)
    for table_name, fields in schemas.TABLES.items():
        assert_frames_equal(
            stored_book.table(table_name).select(*fields), staged_book.table(table_name)
        )
    cohorts = {
        source: source.loans((2006, 2006), LoanDetailLevel.MARKET)
        for source in (stored_book, staged_book)
    }
    columns = ["agency_id", "record_id", "seller_name", "sato", "current_weight"]
    assert_frames_equal(
        *[
            source.panel(loans_df).select(*columns, "previous_weight")
            for source, loans_df in cohorts.items()
        ]
    )
    assert_frames_equal(
        *[
            source.reports(loans_df, repeats=False).select(*columns)
            for source, loans_df in cohorts.items()
        ]
    )
    staged_result = prepare_analysis_tables(
        spark, warehouse.folder, staged_book
    ).toArrow()
    assert_frames_equal(prepare_analysis_tables(spark, warehouse.folder), staged_result)


def test_interrupted_load_hides_uncommitted_batch_and_can_resume(
    release, warehouse, loaded, monkeypatch
):
    original_write = warehouse.write_batches

    def fail_in_second_load(name, df, load_id, **options):
        if name == "monthly_observations" and load_id.endswith("2"):
            raise OSError("disk full")
        original_write(name, df, load_id, **options)

    first_quarter_size = sum(
        size
        for (_, batch_name), size in release.batch_sizes.items()
        if batch_name == BATCHES[0]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(warehouse, "write_batches", fail_in_second_load)
        populate(warehouse, release, BATCHES, rows_per_load=first_quarter_size)
    assert collect_sorted_rows(warehouse.table("loans").select("batch").distinct()) == [
        ("2005Q1",)
    ]
    committed_files = warehouse.table("loans").inputFiles()
    servicers_before = collect_sorted_rows(warehouse.table("servicers"))

    populate(warehouse, release, BATCHES, resume=True)
    assert_fact_tables_equal(warehouse, loaded)
    assert set(
        collect_sorted_rows(warehouse.log.finished_table(), "batch", "finished_in_run")
    ) == {("2005Q1", 1), ("2006Q1", 2)}
    assert set(committed_files) < set(warehouse.table("loans").inputFiles())
    assert set(servicers_before) <= set(
        collect_sorted_rows(warehouse.table("servicers"))
    )
    assert {path.split("/")[-3] for path in warehouse.unused_folders()} == {
        "load_id=000001-0002"
    }


def test_corrected_release_replaces_batch_in_every_table(release, warehouse, loaded):
    populate(warehouse, release, BATCHES)
    snapshot = StoredBook(warehouse)
    populate(
        warehouse,
        replace(release, history=release.history.where("NOT marks_end")),
        ["2006Q1"],
    )
    assert_fact_tables_equal(snapshot, loaded)

    summary_df = batch_summary(warehouse)
    assert_frames_equal(
        summary_df.where("batch = '2005Q1'"),
        batch_summary(loaded).where("batch = '2005Q1'"),
    )
    assert collect_sorted_rows(
        summary_df.where("batch = '2006Q1'"), "terminations"
    ) == [(0,), (0,)]
    assert (
        warehouse.table("loans")
        .where("batch = '2006Q1' AND final_zero_balance_code IS NOT NULL")
        .isEmpty()
    )
    assert set(
        collect_sorted_rows(warehouse.log.finished_table(), "batch", "reloaded")
    ) == {("2005Q1", False), ("2006Q1", True)}

    populate(warehouse, release, ["2006Q1"])
    assert_fact_tables_equal(warehouse, loaded)


def test_key_violations_are_rejected_before_any_write(release, loaded):
    loans_df = release.loans
    history_df = release.history
    log_entries = loaded.log.entries()
    invalid_releases = {
        "differing rows": replace(
            release, loans=loans_df.union(loans_df.withColumn("dti", F.lit(1)))
        ),
        "already stored": replace(
            release, loans=loans_df.withColumn("batch", F.lit("2006Q1"))
        ),
        "lack a loan number": replace(
            release, history=history_df.withColumn("date", F.expr("date(NULL)"))
        ),
    }
    for expected_error, invalid_release in invalid_releases.items():
        with pytest.raises(KeyViolation, match=expected_error):
            populate(loaded, invalid_release, ["2006Q1"])
    assert (loaded.log.entries(), loaded.unused_folders()) == (log_entries, [])


def test_duplicate_post_harp_loan_number_is_rejected(spark, release, loaded):
    mapping_df = create_small_dataframe(
        spark, [("A", "H"), ("B", "H")], layouts.to_ddl(layouts.FANNIE_HARP_MAPPING)
    )
    with pytest.raises(
        KeyViolation, match="post_harp_loan_sequence_number more than once"
    ):
        populate(loaded, replace(release, harp_mapping=mapping_df), ["HARP"])


def test_download_is_validated_per_batch_and_corrected_files_are_loaded(
    spark, warehouse, tmp_path
):
    def make_batch(batch_name, *loan_numbers, period="1/1/2015"):
        acquisition_lines = [
            format_line(layouts.FANNIE_ACQUISITION, loan_sequence_number=loan_number)
            for loan_number in loan_numbers
        ]
        performance_lines = [
            format_line(
                layouts.FANNIE_PERFORMANCE,
                loan_sequence_number=loan_numbers[0],
                reporting_period=period,
                msa=msa,
            )
            for msa in (2, 3, 1)
        ]
        return {
            f"fannie/{batch_name}/Acquisition_{batch_name}.txt": acquisition_lines,
            f"fannie/{batch_name}/Performance_{batch_name}.txt": performance_lines,
        }

    def load_files(files, **options):
        download_dir = write_download(tmp_path / "download", files)
        report_df = load_download(
            spark, download_dir, warehouse.folder, FANNIE, **options
        )
        return collect_sorted_rows(
            report_df, "batch", "status", "loans", "observations"
        )

    files = (
        make_batch("2015Q1", "A", "A")
        | make_batch("2015Q2", "B", "A")
        | make_batch("2015Q3", "B")
    )
    files |= make_batch("2015Q4", "C", period="soon") | {
        "fannie/HARP_Files/Loan_Mapping.txt": ["A,H"]
    }
    expected = [
        ("2015Q1", "loaded", 1, 3),
        ("2015Q2", "rejected", 0, 0),
        ("2015Q3", "loaded", 1, 3),
        ("2015Q4", "rejected", 0, 0),
        ("HARP", "skipped", 0, 0),
    ]
    assert load_files(files) == expected
    reasons = collect_sorted_rows(warehouse.rejected_lines(), "batch", "reason")
    assert reasons == [("2015Q2", "repeated_key"), *[("2015Q4", "bad_value")] * 3]

    # 2015Q2 is unchanged, so it is not revalidated.
    expected[3] = ("2015Q4", "loaded", 1, 3)
    assert load_files(make_batch("2015Q4", "C"), rows_per_load=1) == expected
    assert collect_sorted_rows(warehouse.rejected_lines(), "batch", "reason") == [
        ("2015Q2", "repeated_key")
    ]
    assert collect_sorted_rows(
        warehouse.table("loans"), "loan_sequence_number", "msa"
    ) == [("A", 1), ("B", 1), ("C", 1)]

    # A new release of 2015Q1 removes loan A, so 2015Q2 can include it without a key conflict.
    expected[1] = ("2015Q2", "loaded", 2, 3)
    assert (
        load_files(
            make_batch("2015Q1", "D") | make_batch("2015Q2", "A", "E"), replace=True
        )
        == expected
    )
