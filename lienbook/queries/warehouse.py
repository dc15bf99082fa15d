"""Data quality checks on incoming data, and warehouse jobs that run against a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lienbook.agencies import AGENCIES, FANNIE, FREDDIE, Agency
from lienbook.operators import quality, refinance
from lienbook.operators.lenders import new_lenders
from lienbook.plans import analysis, load
from lienbook.plans.book import LoanDetailLevel, StagedBook, open_book
from lienbook.plans.sql import query_book
from lienbook.session import run_concurrently
from lienbook.sources import delivery
from lienbook.sources.staged import STAGED_KEYS, read_staged
from lienbook.storage.scratch import scratch_folder, materialize_to_scratch
from lienbook.storage.warehouse import Warehouse

SERVICER_PERFORMANCE_STATEMENT = """
    WITH yearly AS (
        SELECT
            agency_id,
            servicer_id,
            year(date) AS report_year,
            count(*) AS loan_months,
            count_if(dq_status >= 2) AS serious_months,
            double(sum(previous_weight)) AS balance,
            double(sum(if(zero_balance_code = 1, previous_weight, 0))) AS prepaid
        FROM loan_monthly
        GROUP BY ALL
    )
    SELECT
        agencies.name AS agency,
        servicers.name AS servicer,
        report_year,
        loan_months,
        serious_months / loan_months AS serious_share,
        cpr(try_divide(prepaid, balance)) AS cpr
    FROM yearly
    JOIN agencies ON agencies.id = agency_id
    LEFT JOIN servicers ON servicers.id = servicer_id
"""


def scan_quarterly_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches in the delivered lines, pairing each loan file with its monthly file."""
    return delivery.scan_quarterly_batches(read_staged(spark, folder, "delivery_lines"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write delivered lines that fail layout validation to a quarantine table, and return that table."""
    return materialize_to_scratch(
        delivery.find_invalid_lines(read_staged(spark, folder, "delivery_lines")),
        "quarantine",
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, duplicate and conflicting keys in each staged table."""
    return quality.constraint_violations(
        {name: read_staged(spark, folder, name) for name in STAGED_KEYS}, STAGED_KEYS
    )


def history_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan records, gaps, duplicates, late rows and loans without history for each batch."""
    book = StagedBook(spark, folder)
    return quality.history_coverage_audit(
        book.loans(detail=LoanDetailLevel.TERMS), book.history
    )


def harp_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find refinance links that are not one-to-one between known loans, and HARP loans with no link."""
    book = StagedBook(spark, folder)
    return refinance.harp_link_audit(book.loan_rows, book.staged("fannie_harp_mapping"))


def extend_servicers(spark: SparkSession, folder: str) -> DataFrame:
    """Add each agency's new lender names to the lender lookup table in turn, and return the stored table."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.create({})
    for agency in AGENCIES:
        book = StagedBook(spark, folder, [agency])
        warehouse.add_lenders(
            new_lenders(book.loan_rows, book.history, warehouse.table("servicers"))
        )
    return warehouse.table("servicers")


def populate_fannie_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged Fannie batches into a new warehouse and return the counts per batch."""
    return _populate(spark, folder, FANNIE)


def populate_freddie_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged Freddie batches into a new warehouse and return the counts per batch."""
    return _populate(spark, folder, FREDDIE)


def _populate(spark: SparkSession, folder: str, agency: Agency) -> DataFrame:
    book = StagedBook(spark, folder, [agency])
    release = load.Release.of(book)
    warehouse, _ = run_concurrently(
        spark,
        lambda: load.create_from_staged(book, scratch_folder(spark, "warehouse")),
        lambda: release.batch_sizes,
    )
    load.populate(warehouse, release)
    return load.batch_summary(warehouse).select("batch", *load.LOAD_COUNTS)


def prepare_analysis_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the study's nine analysis tables and report their sizes and balances."""
    book = StagedBook(spark, folder).prepared()
    return analysis.prepare_analysis_tables(
        spark, scratch_folder(spark, "warehouse"), book
    )


def warehouse_sql(
    spark: SparkSession, folder: str, statement: str = SERVICER_PERFORMANCE_STATEMENT
) -> DataFrame:
    """Run SQL on the warehouse tables. The default query reports delinquency and prepayment by servicer and year."""
    return query_book(open_book(spark, folder), statement)
