"""Streaming tables derived from cumulative per-loan state. Each micro-batch writes only the loans it contains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import ratio, total
from lienbook.operators.history import REPORT_ORDER, first_event_aggregates
from lienbook.sources.layouts import MONEY
from lienbook.storage.incremental import IncrementalTable
from lienbook.storage.scratch import checkpoint, materialize_to_scratch
from lienbook.streaming.job import TableJob


class LoanOutcomes(TableJob):
    """Track each loan's first default and first termination. Late-arriving rows can move these dates earlier."""

    output_mode = "update"
    key = LOAN_KEY
    fields = {
        "agency_id": "int",
        "loan_sequence_number": "string",
        "history_rows": "bigint",
        "first_serious_dq_date": "date",
        "final_zero_balance_code": "int",
        "final_zero_balance_date": "date",
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*LOAN_KEY).agg(
            F.count("*").alias("history_rows"), *first_event_aggregates()
        )


class CurrentLoanStatus(TableJob):
    """Track each loan's latest monthly report. A late-arriving row for an earlier month never overwrites it."""

    output_mode = "update"
    key = LOAN_KEY
    fields = {
        "agency_id": "int",
        "loan_sequence_number": "string",
        "reporting_period": "date",
        "record_id": "bigint",
        "current_upb": MONEY,
        "dq_status": "int",
        "zero_balance_code": "int",
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        report = F.struct(
            *REPORT_ORDER, "current_upb", "dq_status", "zero_balance_code"
        )
        latest_df = stream_df.groupBy(*LOAN_KEY).agg(F.max(report).alias("report"))
        return latest_df.select(*LOAN_KEY, "report.*").withColumnRenamed(
            "date", "reporting_period"
        )


class VintageDefaults(TableJob):
    """Track the cumulative default rate by vintage for a static ``loans`` DataFrame with one row per loan.

    Defaulted loans are stored in a separate table. Streaming deduplication could also track them, but it does no
    partial aggregation before the shuffle, so all rows for a hot loan key would go to a single task.
    """

    key = ["vintage"]
    fields = {
        "vintage": "int",
        "loan_count": "bigint",
        "original_balance": "decimal(24,2)",
        "defaulted_loans": "bigint",
        "defaulted_balance": "decimal(24,2)",
        "default_rate": "double",
    }

    def __init__(self, spark: SparkSession, folder: str, loans: DataFrame):
        super().__init__(spark, folder)
        self._loans = materialize_to_scratch(
            loans.select(*LOAN_KEY, "vintage", "original_upb"), "loans"
        )
        self._originated = checkpoint(
            _aggregate_by_vintage(self._loans, "loan_count", "original_balance")
        )
        self._defaulted = IncrementalTable(
            spark, f"{folder}/defaulted", dict(self._loans.dtypes)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("marks_default").select(*LOAN_KEY)

    def store(self, batch_df: DataFrame, increment: int) -> None:
        if increment not in self._defaulted.increments():
            new_defaults_df = batch_df.distinct().join(
                self._defaulted.read(), LOAN_KEY, "left_anti"
            )
            self._defaulted.append(
                new_defaults_df.join(self._loans, LOAN_KEY), increment
            )
        self.table.upsert(self._rates(), increment)

    def read(self) -> DataFrame:
        return self.table.read() if self.table.increments() else self._rates()

    def _rates(self) -> DataFrame:
        defaulted_df = _aggregate_by_vintage(
            self._defaulted.read(), "defaulted_loans", "defaulted_balance"
        )
        vintages_df = self._originated.join(defaulted_df, "vintage", "left").fillna(0)
        return vintages_df.withColumn(
            "default_rate", ratio("defaulted_balance", "original_balance")
        )


def _aggregate_by_vintage(
    loans: DataFrame, count_col: str, balance_col: str
) -> DataFrame:
    valid_df = loans.where("vintage IS NOT NULL")
    return valid_df.groupBy("vintage").agg(
        F.count("*").alias(count_col), total("original_upb").alias(balance_col)
    )
