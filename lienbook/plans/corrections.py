"""Upsert late-arriving, duplicate and corrected records into a history table with one row per loan and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.operators.increments import (
    aggregate_and_partition_by_year,
    read_stored_rows_in_window,
)
from lienbook.sources.layouts import MONEY, Fields
from lienbook.storage.incremental import IncrementalTable

REPORT_KEY = [*LOAN_KEY, "reporting_period"]

CORRECTED_HISTORY: Fields = {
    "agency_id": "int",
    "loan_sequence_number": "string",
    "reporting_period": "date",
    "record_id": "bigint",
    "current_upb": MONEY,
    "dq_status": "string",
    "zero_balance_code": "string",
    "batch": "string",
}


def open_corrected_history(
    spark: SparkSession, folder: str, fields: Fields = CORRECTED_HISTORY
) -> IncrementalTable:
    """Open the merged history table in ``folder``. ``fields`` may include additional raw columns to keep."""
    return IncrementalTable(
        spark, folder, fields, key=REPORT_KEY, date="reporting_period"
    )


def merge_corrections(table: IncrementalTable, increment_df: DataFrame) -> None:
    """Upsert an increment, keeping the entire row with the highest ``record_id`` for each loan and month.

    The merge is order-independent and idempotent, so increments can safely be replayed or retried after a failure.
    """
    value_cols = [name for name in table.fields if name not in REPORT_KEY]
    incoming_df = increment_df.select(
        *REPORT_KEY, F.struct(*value_cols).alias("report")
    )
    existing_df = (
        read_stored_rows_in_window(table, increment_df)
        .selectExpr(*REPORT_KEY, "record_id AS stored_id")
        .dropna()
    )
    latest_aggs = [
        F.expr("max_by(report, report.record_id) AS report"),
        F.expr("max(stored_id) AS stored_id"),
    ]
    changes_df = (
        aggregate_and_partition_by_year(
            incoming_df, existing_df, table.date, REPORT_KEY, *latest_aggs
        )
        .select(*REPORT_KEY, "report.*", "stored_id")
        .where("stored_id IS NULL OR record_id > stored_id")
    )
    table.upsert(
        changes_df,
        max(table.increments(), default=-1) + 1,
        may_replace=F.isnotnull("stored_id"),
        filed=True,
    )
