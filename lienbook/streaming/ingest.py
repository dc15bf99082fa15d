"""Streaming ingestion of the agencies' monthly text files from a download folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, BATCH_KEY
from lienbook.functions.finance import total
from lienbook.session import run_concurrently, union_by_name
from lienbook.sources.delivery import (
    MONTHLY,
    delivered_path,
    file_kinds,
    parse_lines,
    strip_carriage_return,
)
from lienbook.storage.incremental import IncrementalTable
from lienbook.storage.scratch import cached
from lienbook.streaming.job import (
    MAX_MICRO_BATCH_BYTES,
    StreamJob,
    create_file_stream_reader,
)

_BATCH = {"agency_id": "int", "batch": "string"}
_QUARANTINE = {
    **_BATCH,
    "file_path": "string",
    "line_text": "string",
    "reason": "string",
    "field_name": "string",
}


def line_stream(
    spark: SparkSession,
    download_folder: str,
    micro_batch_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream the lines of monthly files in a download folder as ``file_path`` and ``line_text`` columns.

    Files must appear atomically, so write them elsewhere and move them in once complete.
    """
    text_df = create_file_stream_reader(spark, micro_batch_bytes).text(
        f"{download_folder}/*/*/{{Performance_,*_time}}*.txt", lineSep="\n"
    )
    return text_df.select(
        delivered_path().alias("file_path"),
        strip_carriage_return("value").alias("line_text"),
    )


class DeliveryIngest(StreamJob):
    """Appends valid parsed records to a table per agency, and invalid lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._kinds = {
            agency: kind for agency in AGENCIES for kind in file_kinds(agency, MONTHLY)
        }
        self.rows = {
            agency: IncrementalTable(
                spark, f"{folder}/{agency.history_table}", {**kind.fields, **_BATCH}
            )
            for agency, kind in self._kinds.items()
        }
        self.quarantine = IncrementalTable(spark, f"{folder}/quarantine", _QUARANTINE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = union_by_name(
            parse_lines(stream_df, kind) for kind in self._kinds.values()
        )
        return parsed_df.withColumn(
            "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        routes = [
            (table, f"reason IS NULL AND agency_id = {agency.id}")
            for agency, table in self.rows.items()
        ]
        routes.append((self.quarantine, "reason IS NOT NULL"))
        append_tasks = [
            partial(table.append, batch_df.where(condition), increment)
            for table, condition in routes
            if increment not in table.increments()
        ]
        with cached(batch_df):
            run_concurrently(self.spark, *append_tasks)

    def summary(self) -> DataFrame:
        """Return stored and quarantined counts, total stored balance and reporting period range per monthly file."""
        stored_dfs = [
            table.read().selectExpr(
                *BATCH_KEY, "true AS is_stored", "current_upb", "reporting_period"
            )
            for table in self.rows.values()
        ]
        lines_df = union_by_name(
            [
                *stored_dfs,
                self.quarantine.read().selectExpr(*BATCH_KEY, "false AS is_stored"),
            ]
        )
        return lines_df.groupBy(*BATCH_KEY).agg(
            F.expr("count_if(is_stored) AS stored_rows"),
            F.expr("count_if(NOT is_stored) AS quarantined_lines"),
            total("current_upb").alias("balance"),
            F.min("reporting_period").alias("first_period"),
            F.max("reporting_period").alias("last_period"),
        )
