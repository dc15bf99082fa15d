"""Setup jobs: build the monthly house-price index (HPI) files and initialise a warehouse from lookup files."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lienbook.operators.house_prices import (
    combine_hpi_feeds,
    hpi_index_catalog,
    interpolate_hpi,
)
from lienbook.operators.quality import constraint_violations
from lienbook.plans.book import StoredBook
from lienbook.plans.sql import register_views
from lienbook.session import run_concurrently, union_by_name
from lienbook.sources import lookups
from lienbook.storage import schemas
from lienbook.storage.scratch import checkpoint
from lienbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_hpi_files(
    spark: SparkSession, feed_folder: str, lookup_folder: str
) -> DataFrame:
    """Build the monthly HPI file and its catalogue from the four quarterly feeds. Returns the written index values."""
    monthly_hpi = checkpoint(
        interpolate_hpi(combine_hpi_feeds(*lookups.read_hpi_feeds(spark, feed_folder)))
    )
    lookups.write_hpi_files(monthly_hpi, hpi_index_catalog(monthly_hpi), lookup_folder)
    return lookups.read_hpi_values(spark, lookup_folder)


def init_warehouse(
    spark: SparkSession, lookup_folder: str, warehouse_folder: str
) -> DataFrame:
    """Create a warehouse, or refresh the lookups of an existing one, and register its tables as temporary views.

    Returns the row count and null cell count of each table.
    """
    lookup_tables = {
        "hpi_indexes": lookups.read_hpi_indexes(spark, lookup_folder),
        "hpi_values": lookups.read_hpi_values(spark, lookup_folder),
        "mortgage_rates": lookups.read_mortgage_rates(spark, lookup_folder),
        "raw_msa_county_mappings": lookups.read_msa_counties(spark, lookup_folder),
    }
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.create(lookup_tables)
    warehouse_tables = {name: warehouse.table(name) for name in schemas.TABLES}
    run_concurrently(
        spark,
        partial(
            report_repeated_keys,
            warehouse_tables,
            {name: schemas.KEYS[name] for name in lookup_tables},
        ),
        partial(register_views, StoredBook(warehouse)),
    )
    return union_by_name(
        _count_rows_and_nulls(name, df) for name, df in warehouse_tables.items()
    )


def report_repeated_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> None:
    """Log a warning for each table that has duplicate keys."""
    for violation in (
        constraint_violations(tables, keys).where("repeated_keys > 0").collect()
    ):
        message = "%s repeats %d keys, %d of them with differing rows"
        log.warning(
            message,
            violation.table_name,
            violation.repeated_keys,
            violation.conflicting_keys,
        )


def _count_rows_and_nulls(table_name: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS row_count",
        f"zeroifnull(sum({null_count_expr})) AS null_cells",
    )
