"""Geographic queries: house price indexes (HPI), metro and county lookups, and default rate maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.operators import defaults, geography, house_prices
from lienbook.plans import study
from lienbook.plans.analysis import BUBBLE_VINTAGES
from lienbook.plans.book import LoanDetailLevel, StagedBook, open_book
from lienbook.session import union_by_name
from lienbook.storage.scratch import scratch_folder


def combine_hpi_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the national, state and two metro HPI feeds using a common set of index IDs."""
    return StagedBook(spark, folder).hpi_quarters()


def hpi_index_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each house price index with its name, type and first month."""
    return house_prices.hpi_index_catalog(
        house_prices.interpolate_hpi(combine_hpi_feeds(spark, folder))
    )


def defaults_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate of bubble-era loans by state."""
    return defaults.defaults_by_state(open_book(spark, folder).loans(BUBBLE_VINTAGES))


def defaults_by_msa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate of bubble-era loans by metropolitan statistical area (MSA)."""
    return defaults.defaults_by_msa(open_book(spark, folder).loans(BUBBLE_VINTAGES))


def msa_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name of each MSA and metropolitan division."""
    return geography.msa_names(_read_counties(spark, folder))


def msa_county_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each MSA and metropolitan division to its counties."""
    return geography.msa_county_mapping(_read_counties(spark, folder))


def county_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each California and Florida county with its MSA's bubble-era default rate."""
    return geography.county_default_rates(
        defaults_by_msa(spark, folder), _read_counties(spark, folder)
    )


def _read_counties(spark: SparkSession, folder: str) -> DataFrame:
    return open_book(spark, folder).table("raw_msa_county_mappings")


def state_map_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the state map JSON file and return its text and entry count."""
    return _read_map(
        spark,
        study.write_state_map(
            defaults_by_state(spark, folder), scratch_folder(spark, "maps")
        ),
    )


def county_map_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the California and Florida county map JSON files and return each file's text and entry count."""
    paths = study.write_county_maps(
        county_default_rates(spark, folder), scratch_folder(spark, "maps")
    )
    return union_by_name(
        _read_map(spark, path).select(F.lit(state).alias("state"), "*")
        for state, path in paths.items()
    )


def _read_map(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, wholetext=True)
    return text_df.selectExpr(
        "value AS json_text", "bigint(json_array_length(value)) AS entries"
    )


def price_fall_and_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's maximum HPI drawdown with the default rate of its bubble-era loans."""
    book = open_book(spark, folder)
    loans_df = book.loans(BUBBLE_VINTAGES, LoanDetailLevel.PRICE_INDEX)
    return defaults.hpi_drawdowns_with_default_rates(
        loans_df, book.hpi_indexes, book.hpi_values
    )
