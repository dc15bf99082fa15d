"""Readers and writers for delimited lookup files: quarterly HPI feeds, the derived monthly index, rates and counties.

Each path may be a single file or a folder of part files. Reads fail on values that do not match the column type.
"""

from pyspark.sql import DataFrame, SparkSession

from lienbook.sources import layouts
from lienbook.sources.layouts import Fields

# File names of the four quarterly house price index (HPI) feeds, as published by the FHFA.
NATIONAL_FEED_FILE = "HPI_PO_us_and_census.txt"
STATE_FEED_FILE = "HPI_PO_state.txt"
METRO_PURCHASE_FEED_FILE = "HPI_PO_metro.txt"
METRO_ALL_FEED_FILE = "HPI_AT_metro.txt"

# Files expected in a lookup folder.
HPI_INDEXES_FILE = "hpi_indexes.txt"
HPI_VALUES_FILE = "hpi_values.txt"
MORTGAGE_RATES_FILE = "mortgage_rates.csv"
MSA_COUNTIES_FILE = "msa_counties.csv"

# Standard CSV quoting (embedded quotes are doubled), preserving leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, folder: str, name: str, separator: str, *, header: bool = False
) -> None:
    """Overwrite ``<folder>/<name>`` with delimited text that round-trips through this module's readers."""
    df.write.csv(
        f"{folder}/{name}", mode="overwrite", sep=separator, header=header, **_DIALECT
    )


def _read_delimited(
    spark: SparkSession, path: str, separator: str, *, header: bool, schema: str | None
) -> DataFrame:
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        header=header,
        multiLine=True,
        mode="FAILFAST",
        **_DIALECT,
    )


def _read_by_position(
    spark: SparkSession,
    path: str,
    fields: Fields,
    separator: str,
    *,
    header: bool = False,
) -> DataFrame:
    return _read_delimited(
        spark, path, separator, header=header, schema=layouts.to_ddl(fields)
    )


def _read_feed_by_header(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Select and cast ``fields`` by name, since the published feeds have extra columns that change over time."""
    feed_df = _read_delimited(
        spark, path, "\t", header=True, schema=None
    ).withColumnRenamed("year", "yr")
    return feed_df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in fields.items()
        ]
    )


def read_hpi_feeds(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read the national, state, metro purchase-only and metro all-transactions feeds. Only the last has no header."""
    return (
        _read_feed_by_header(
            spark, f"{folder}/{NATIONAL_FEED_FILE}", layouts.HPI_NATIONAL
        ),
        _read_feed_by_header(spark, f"{folder}/{STATE_FEED_FILE}", layouts.HPI_STATE),
        _read_feed_by_header(
            spark, f"{folder}/{METRO_PURCHASE_FEED_FILE}", layouts.HPI_METRO_PURCHASE
        ),
        _read_by_position(
            spark, f"{folder}/{METRO_ALL_FEED_FILE}", layouts.HPI_METRO_ALL, "\t"
        ),
    )


def write_hpi_files(values_df: DataFrame, indexes_df: DataFrame, folder: str) -> None:
    """Write the monthly HPI values and index metadata as headerless pipe-delimited text."""
    write_delimited(values_df.select(*layouts.HPI_VALUES), folder, HPI_VALUES_FILE, "|")
    write_delimited(
        indexes_df.select(*layouts.HPI_INDEXES), folder, HPI_INDEXES_FILE, "|"
    )


def read_hpi_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index metadata written by :func:`write_hpi_files`."""
    return _read_by_position(
        spark, f"{folder}/{HPI_INDEXES_FILE}", layouts.HPI_INDEXES, "|"
    )


def read_hpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly HPI values written by :func:`write_hpi_files`."""
    return _read_by_position(
        spark, f"{folder}/{HPI_VALUES_FILE}", layouts.HPI_VALUES, "|"
    )


def read_mortgage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read monthly market mortgage rates, skipping the header and mapping columns by position."""
    return _read_by_position(
        spark,
        f"{folder}/{MORTGAGE_RATES_FILE}",
        layouts.MORTGAGE_RATES,
        ",",
        header=True,
    )


def read_msa_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Read the MSA-to-county mapping, skipping the header and mapping columns by position."""
    return _read_by_position(
        spark, f"{folder}/{MSA_COUNTIES_FILE}", layouts.MSA_COUNTIES, ",", header=True
    )
