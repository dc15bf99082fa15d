"""Streaming tables derived from individual loan-month records.

Tracking every loan-month in streaming state would put the entire history in the state store. These jobs are
stateless instead: they read the months affected by each micro-batch from their own Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import total
from lienbook.functions.months import month_number
from lienbook.operators.delinquency import SERIOUS_STATUS
from lienbook.operators.history import (
    MONTHLY_FIELDS,
    REPORT_ORDER,
    imputed_balance,
    previous_month_columns,
    with_prior_row,
)
from lienbook.operators.increments import (
    aggregate_and_partition_by_year,
    read_stored_rows_in_window,
)
from lienbook.operators.skew import SkewAwareRows, bloom_filter_by_keys
from lienbook.sources.layouts import MONEY
from lienbook.storage.incremental import IncrementalTable
from lienbook.storage.schemas import MONTHLY_OBSERVATIONS
from lienbook.storage.scratch import cached, materialize_to_scratch
from lienbook.streaming.job import TableJob


class MonthlyObservations(TableJob):
    """Maintain the monthly fact table for a static ``loans`` DataFrame with one row per loan.

    A row that backfills a gap or repeats a month also updates the previous-month values of the next stored row.
    """

    key = ["agency_id", "record_id"]
    date = "date"
    fields = {
        "agency_id": "int",
        "loan_sequence_number": "string",
        **{
            name: data_type
            for name, data_type in MONTHLY_OBSERVATIONS.items()
            if name != "loan_id"
        },
        # The balance before imputation, which the next month uses as its previous balance.
        "reported_upb": MONEY,
    }

    def __init__(self, spark: SparkSession, folder: str, loans: DataFrame):
        super().__init__(spark, folder)
        self._loans = materialize_to_scratch(
            loans.select(*LOAN_KEY, "original_upb"), "loans"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*LOAN_KEY, *REPORT_ORDER, *MONTHLY_FIELDS)

    def store(self, batch_df: DataFrame, increment: int) -> None:
        existing_df = read_stored_rows_in_window(self.table, batch_df, reach=1)
        with cached(
            existing_df.withColumn("current_upb", F.col("reported_upb")).select(
                *batch_df.columns
            )
        ) as adjacent_df:
            merged = with_prior_row(
                SkewAwareRows.split(
                    _union_with_new_flag(adjacent_df, batch_df), LOAN_KEY
                ),
                "is_new",
            )
            follows_new_row = F.col("prior.is_new") & (
                month_number("date") - month_number("prior.date") <= 1
            )
            loans = bloom_filter_by_keys(self._loans, batch_df, LOAN_KEY)
            changes_df = (
                merged.join(loans).frame().where(F.col("is_new") | follows_new_row)
            )
            balance_cols = {
                "reported_upb": F.col("current_upb"),
                "current_upb": imputed_balance(),
            }
            self.table.upsert(
                changes_df.withColumns(previous_month_columns() | balance_cols),
                increment,
                may_replace=~F.col("is_new"),
            )


class MonthlyDelinquency(TableJob):
    """Maintain running totals of all reports and seriously delinquent reports per agency and month.

    Duplicate rows are counted once; a correction with a different status or balance counts as an additional report.
    """

    key = ["agency_id", "reporting_period"]
    fields = {
        "agency_id": "int",
        "reporting_period": "date",
        "reports": "bigint",
        "serious_reports": "bigint",
        "balance": "decimal(24,2)",
        "serious_balance": "decimal(24,2)",
    }

    _REPORT = {
        "loan_sequence_number": "string",
        "agency_id": "int",
        "reporting_period": "date",
        "raw_dq_status": "string",
        "current_upb": MONEY,
        "is_serious": "boolean",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = IncrementalTable(
            spark, f"{folder}/reports", self._REPORT, date="reporting_period"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports_df = stream_df.selectExpr(
            "*",
            "date AS reporting_period",
            f"dq_status >= {SERIOUS_STATUS} AS is_serious",
        )
        return reports_df.select(*self._REPORT)

    def store(self, batch_df: DataFrame, increment: int) -> None:
        if increment not in self._seen.increments():
            existing_df = read_stored_rows_in_window(self._seen, batch_df).selectExpr(
                "*", "false AS is_new"
            )
            incoming_df = batch_df.selectExpr("*", "true AS is_new")
            is_new = F.expr("bool_and(is_new) AS is_new")
            reports_df = aggregate_and_partition_by_year(
                incoming_df, existing_df, self._seen.date, list(self._REPORT), is_new
            )
            self._seen.append(reports_df.where("is_new"), increment, filed=True)

        new_reports_df = self._seen.read_increment(increment).selectExpr(
            *self.key,
            "1 AS reports",
            "if(is_serious, 1, 0) AS serious_reports",
            "current_upb AS balance",
            "if(is_serious, current_upb, NULL) AS serious_balance",
        )
        totals_df = (
            new_reports_df.unionByName(self.table.read())
            .groupBy(*self.key)
            .agg(
                *[F.sum(name).alias(name) for name in ("reports", "serious_reports")],
                *[total(name).alias(name) for name in ("balance", "serious_balance")],
            )
        )
        self.table.upsert(totals_df, increment)


def _union_with_new_flag(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return existing_df.selectExpr("*", "false AS is_new").unionByName(
        incoming_df.selectExpr("*", "true AS is_new")
    )
