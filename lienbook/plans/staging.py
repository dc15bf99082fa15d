"""Convert text files into staged tables for analyses that need the raw rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, BATCH_KEY, FANNIE, HARP_BATCH, Agency
from lienbook.functions.finance import total
from lienbook.operators import collateral, lenders, quality
from lienbook.operators.skew import SkewAwareRows, PrecedingSum
from lienbook.plans.book import LoanDetailLevel, StagedBook
from lienbook.session import run_concurrently, create_small_dataframe, union_by_name
from lienbook.sources import delivery, lookups
from lienbook.sources.delivery import LOANS, MAPPING, MONTHLY, DeliveredBatch
from lienbook.sources.staged import HPI_FEEDS
from lienbook.storage.schemas import REJECTED_LINES
from lienbook.storage.scratch import (
    materialize,
    materialize_to_scratch,
    temporary_folder,
)

# Reason code for a well-formed loan row that duplicates an earlier loan number.
REPEATED_LOAN = "repeated_loan"


def stage_download(spark: SparkSession, download: str, staged: str) -> DataFrame:
    """Stage a download's loan, history and mapping tables, write three reports, and return a per-batch summary.

    Every valid line of every recognised file is staged, including orphans and incomplete batches, with the same
    ``record_id`` a load would assign. Loans are deduplicated to their first row by batch, then line. Other outputs:

    - ``refused/<table>`` and ``dropped/<table>``: invalid lines and duplicate loans, with file, line number and reason;
    - ``reports/<name>``: ``history_coverage_audit``, ``servicing_transfers`` and ``loss_severity``.

    The tables do not depend on how the input files are split, and rerunning the job overwrites them.
    """
    batches = {
        agency: delivery.find_batches(spark, download, agency) for agency in AGENCIES
    }
    table_specs = [("fannie_harp_mapping", FANNIE, MAPPING)]
    for agency in AGENCIES:
        table_specs += [
            (agency.loan_table, agency, LOANS),
            (agency.history_table, agency, MONTHLY),
        ]
    stage = partial(_stage_table, spark, download, staged)
    write_tasks = [
        partial(stage, table, agency, role, batches[agency])
        for table, agency, role in table_specs
    ]
    rejected_dfs = run_concurrently(spark, *write_tasks)

    book = StagedBook(spark, staged)
    report_tasks = [
        partial(report, book)
        for report in (_report_coverage, _report_transfers, _report_losses)
    ]
    batch_keys = [
        (agency.id, batch.name) for agency in AGENCIES for batch in batches[agency]
    ]
    harp_batch_exprs = [f"{FANNIE.id} AS agency_id", f"'{HARP_BATCH}' AS batch"]
    metric_dfs = [
        create_small_dataframe(spark, batch_keys, "agency_id int, batch string"),
        *run_concurrently(spark, *report_tasks),
        book.staged("fannie_harp_mapping").selectExpr(
            *harp_batch_exprs, "1 AS mapping_rows"
        ),
        union_by_name(rejected_dfs).selectExpr(*BATCH_KEY, "1 AS refused_lines"),
    ]

    def sum_columns(*columns: str) -> list[Column]:
        return [F.zeroifnull(F.sum(column)).alias(column) for column in columns]

    return (
        union_by_name(metric_dfs)
        .groupBy(*BATCH_KEY)
        .agg(
            *sum_columns(
                "loans",
                "history_rows",
                "orphan_rows",
                "late_rows",
                "transfers",
                "liquidations",
            ),
            total("net_loss").alias("net_loss"),
            *sum_columns("mapping_rows", "refused_lines"),
        )
    )


def _stage_table(
    spark: SparkSession,
    download: str,
    staged: str,
    table: str,
    agency: Agency,
    role: str,
    batches: Sequence[DeliveredBatch],
) -> DataFrame:
    """Stage one table, quarantining invalid lines and duplicate loan rows. Returns the invalid lines."""
    quarantine_columns = [*BATCH_KEY, *REJECTED_LINES]
    with temporary_folder(spark, "lines") as temp_folder:
        lines = delivery.number_lines(
            delivery.parse_files(spark, download, agency, role, batches, temp_folder)
        )
        valid_df = lines.where("reason IS NULL")
        if role == LOANS:
            by_loan = SkewAwareRows.split(valid_df, ["loan_sequence_number"])
            ranked_df = by_loan.look_back(
                ["batch", "line_id"], earlier_rows=PrecedingSum(F.lit(1))
            ).frame()
            ranked_df = materialize(ranked_df, temp_folder, "ranked")
            duplicates_df = ranked_df.where("earlier_rows > 0").withColumn(
                "reason", F.lit(REPEATED_LOAN)
            )
            materialize(
                duplicates_df.select(*quarantine_columns), f"{staged}/dropped", table
            )
            valid_df = ranked_df.where("earlier_rows = 0")
        materialize(delivery.staged_rows(valid_df, table), staged, f"{table}.parquet")
        return materialize(
            lines.where("reason IS NOT NULL").select(*quarantine_columns),
            f"{staged}/refused",
            table,
        )


def _report_coverage(book: StagedBook) -> DataFrame:
    """Write and return the history coverage audit."""
    audit = quality.history_coverage_audit(
        book.loans(detail=LoanDetailLevel.TERMS), book.history
    )
    return materialize(audit, f"{book.folder}/reports", "history_coverage_audit")


def _report_transfers(book: StagedBook) -> DataFrame:
    """Write the servicing transfer report, and return one row per transfer with its batch key."""
    transfers = materialize_to_scratch(lenders.transfer_rows(book.history), "transfers")
    materialize(
        lenders.servicing_transfers(transfers),
        f"{book.folder}/reports",
        "servicing_transfers",
    )
    return transfers.selectExpr(*BATCH_KEY, "1 AS transfers")


def _report_losses(book: StagedBook) -> DataFrame:
    """Write the loss severity report, and return one row per liquidation with its loan's batch key and net loss."""
    loans = book.loans(detail=LoanDetailLevel.TERMS).select(
        *BATCH_KEY, "loan_sequence_number", "vintage"
    )
    liquidations = materialize_to_scratch(
        collateral.liquidated_loans(loans, book.history), "liquidations"
    )
    materialize(
        collateral.loss_severity(liquidations),
        f"{book.folder}/reports",
        "loss_severity",
    )
    return liquidations.selectExpr(*BATCH_KEY, "1 AS liquidations", "net_loss")


def stage_lookups(
    spark: SparkSession, feed_folder: str, lookup_folder: str, staged: str
) -> DataFrame:
    """Write the house-price feeds, market rates and counties as staged tables, and return their row counts."""
    tables = dict(
        zip(HPI_FEEDS, lookups.read_hpi_feeds(spark, feed_folder), strict=True)
    )
    tables["mortgage_rates"] = lookups.read_mortgage_rates(spark, lookup_folder)
    tables["msa_counties"] = lookups.read_msa_counties(spark, lookup_folder)

    def stage_lookup(table: str) -> tuple[str, int]:
        return table, materialize(tables[table], staged, f"{table}.parquet").count()

    row_counts = run_concurrently(
        spark, *[partial(stage_lookup, table) for table in tables]
    )
    return create_small_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )
