"""Staged tables: agency records parsed into typed columns and stored as Parquet tables in a single folder.

Loan and history rows include their source ``batch``. History rows also have a unique ``record_id`` that increases in
arrival order and breaks ties between rows for the same month.
"""

from pyspark.sql import DataFrame, SparkSession

from lienbook.sources import layouts
from lienbook.sources.layouts import Fields

_BATCH = {"batch": "string"}
_RECORD = {"record_id": "bigint"}

STAGED_TABLES: dict[str, Fields] = {
    "fannie_acquisitions": {**layouts.FANNIE_ACQUISITION, **_BATCH},
    "fannie_performance": {**_RECORD, **layouts.FANNIE_PERFORMANCE, **_BATCH},
    "fannie_harp_mapping": layouts.FANNIE_HARP_MAPPING,
    "freddie_originations": {**layouts.FREDDIE_HARP_ORIGINATION, **_BATCH},
    "freddie_performance": {**_RECORD, **layouts.FREDDIE_PERFORMANCE, **_BATCH},
    "hpi_national": layouts.HPI_NATIONAL,
    "hpi_state": layouts.HPI_STATE,
    "hpi_metro_purchase": layouts.HPI_METRO_PURCHASE,
    "hpi_metro_all": layouts.HPI_METRO_ALL,
    "mortgage_rates": layouts.MORTGAGE_RATES,
    "msa_counties": layouts.MSA_COUNTIES,
    "delivery_lines": {
        "line_id": "bigint",
        "file_path": "string",
        "line_text": "string",
    },
}

# Expected unique key of each staged table.
STAGED_KEYS = {
    "fannie_acquisitions": ["loan_sequence_number"],
    "fannie_performance": ["loan_sequence_number", "reporting_period"],
    "fannie_harp_mapping": ["pre_harp_loan_sequence_number"],
    "freddie_originations": ["loan_sequence_number"],
    "freddie_performance": ["loan_sequence_number", "reporting_period"],
    "hpi_national": ["division", "yr", "qtr"],
    "hpi_state": ["state", "yr", "qtr"],
    "hpi_metro_purchase": ["cbsa", "yr", "qtr"],
    "hpi_metro_all": ["cbsa", "yr", "qtr"],
    "mortgage_rates": ["rate_month"],
    "msa_counties": ["cbsa_code", "msad_code", "state_fips", "county_fips"],
}

HPI_FEEDS = ("hpi_national", "hpi_state", "hpi_metro_purchase", "hpi_metro_all")


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(layouts.to_ddl(STAGED_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )
