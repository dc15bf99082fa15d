"""Read interface to the loan book, either derived on the fly from staged tables or backed by a warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from enum import Flag
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, LOAN_KEY, Agency
from lienbook.operators import enrich, house_prices
from lienbook.operators.history import (
    MonthRange,
    condensed_history,
    monthly_observations,
    monthly_reports,
    terminations,
    with_weights,
)
from lienbook.operators.lenders import new_lenders, with_lender_ids, with_lender_names
from lienbook.operators.normalize import normalize_history, normalize_loans
from lienbook.operators.skew import HotKeys, broadcast_if_small
from lienbook.session import run_concurrently, union_by_name
from lienbook.sources import layouts
from lienbook.sources.staged import HPI_FEEDS, read_staged
from lienbook.storage import schemas
from lienbook.storage.scratch import checkpoint, materialize_to_scratch
from lienbook.storage.warehouse import Warehouse, agency_table

Vintages = tuple[int, int]


class LoanDetailLevel(Flag):
    """The loan attributes a caller needs. A warehouse stores them all; a staged book derives only those requested."""

    # Attributes from the source loan files.
    TERMS = 0
    # First default and termination, latest MSA, original servicer.
    OUTCOMES = 1
    # The house price index, which depends on the MSA, and its value at origination.
    PRICE_INDEX = 2 | OUTCOMES
    # The spread over the market rate.
    SPREAD = 4
    # The loan that a HARP loan refinanced.
    PREDECESSOR = 8
    # Loan, seller and servicer IDs.
    IDS = 16 | OUTCOMES

    MARKET = PRICE_INDEX | SPREAD
    ALL = MARKET | PREDECESSOR | IDS


def filter_by_vintage(df: DataFrame, vintages: Vintages | None) -> DataFrame:
    """Filter to an inclusive vintage range, or return all rows if no range is given."""
    return df.where(F.col("vintage").between(*vintages)) if vintages else df


class Book(ABC):
    """Loans, their monthly history and the market lookup tables.

    ``history`` contains every monthly row, with no loan-level columns other than the join ``key``.
    ``hpi_indexes``, ``hpi_values`` and ``mortgage_rates`` have one row per key, and are broadcast if their measured
    size is small enough.
    """

    spark: SparkSession
    key: Sequence[str]
    history: DataFrame
    hpi_indexes: DataFrame
    hpi_values: DataFrame
    mortgage_rates: DataFrame

    def prepared(self) -> Self:
        """Run any small prerequisite jobs for a panel with house prices concurrently, rather than each on first use."""
        return self

    @abstractmethod
    def loans(
        self,
        vintages: Vintages | None = None,
        detail: LoanDetailLevel = LoanDetailLevel.OUTCOMES,
    ) -> DataFrame:
        """Return one row per loan, with its terms, lender names and at least the requested ``detail``."""

    def reusable_loans(
        self, detail: LoanDetailLevel, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return all :meth:`loans`, with at least the given ``columns``, in a form that is cheap to read repeatedly."""
        return self.loans(detail=detail)

    @abstractmethod
    def panel(self, loans_df: DataFrame, months: MonthRange | None = None) -> DataFrame:
        """Return one row per monthly report for the given loans, with the loan columns and both balance weights."""

    @abstractmethod
    def reports(self, loans_df: DataFrame, *, repeats: bool = True) -> DataFrame:
        """Return :meth:`panel` without the previous month's values, for analyses that treat months independently.

        If ``repeats`` is false, deduplicate to the latest report for each loan and month.
        """

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a warehouse table by name, with the columns declared in :mod:`lienbook.storage.schemas`."""


class StagedBook(Book):
    """A book derived from staged tables, for workloads that do not justify building a warehouse.

    History is joined to loans on agency and loan number, regardless of batch.
    """

    key = LOAN_KEY

    def __init__(
        self, spark: SparkSession, folder: str, agencies: Sequence[Agency] = AGENCIES
    ):
        self.spark = spark
        self.folder = folder
        self.agencies = agencies

    def staged(self, name: str) -> DataFrame:
        """Read a staged table without transforming it."""
        return read_staged(self.spark, self.folder, name)

    @cached_property
    def loan_rows(self) -> DataFrame:
        """The agencies' normalized loan rows, including duplicates."""
        return union_by_name(
            normalize_loans(self.staged(agency.loan_table), agency)
            for agency in self.agencies
        )

    @cached_property
    def history(self) -> DataFrame:
        """The agencies' normalized monthly rows, including orphan records and all source fields."""
        return union_by_name(
            normalize_history(self.staged(agency.history_table), agency)
            for agency in self.agencies
        )

    def hpi_quarters(self) -> DataFrame:
        """Combine the four house price feeds into one table."""
        return house_prices.combine_hpi_feeds(*map(self.staged, HPI_FEEDS))

    @property
    def hpi_indexes(self) -> DataFrame:
        return house_prices.hpi_index_catalog(self._monthly_hpi)

    @property
    def hpi_values(self) -> DataFrame:
        return self._monthly_hpi.select(*layouts.HPI_VALUES)

    @property
    def mortgage_rates(self) -> DataFrame:
        # Read directly from a file, so Spark decides whether to broadcast based on the file size.
        return self.staged("mortgage_rates")

    def prepared(self) -> Self:
        run_concurrently(
            self.spark,
            lambda: self._monthly_hpi,
            lambda: self._hot_loans,
            lambda: self.loan_rows,
        )
        return self

    def loans(
        self,
        vintages: Vintages | None = None,
        detail: LoanDetailLevel = LoanDetailLevel.OUTCOMES,
    ) -> DataFrame:
        # Rows with the same loan number are duplicates.
        loans_df = filter_by_vintage(self.loan_rows, vintages).dropDuplicates(
            self._shuffle_key
        )
        if LoanDetailLevel.PRICE_INDEX | LoanDetailLevel.IDS in detail:
            run_concurrently(
                self.spark, lambda: self._monthly_hpi, lambda: self._lenders
            )
        if LoanDetailLevel.IDS in detail:
            loans_df = enrich.with_all_outcomes(loans_df, self._condensed)
        elif LoanDetailLevel.OUTCOMES in detail:
            loans_df = enrich.with_outcomes(loans_df, self.history)
        if LoanDetailLevel.PRICE_INDEX in detail:
            loans_df = enrich.with_price_index(
                loans_df, self.hpi_indexes, self.hpi_values
            )
        if LoanDetailLevel.SPREAD in detail:
            loans_df = enrich.with_spread(loans_df, self.mortgage_rates)
        if LoanDetailLevel.PREDECESSOR in detail:
            loans_df = enrich.with_predecessor(
                loans_df, self.staged("fannie_harp_mapping")
            )
        if LoanDetailLevel.IDS in detail:
            loans_df = enrich.with_loan_id(with_lender_ids(loans_df, self._lenders))
        return loans_df

    def reusable_loans(
        self, detail: LoanDetailLevel, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        return materialize_to_scratch(
            self.loans(detail=detail).select(*columns), "loans"
        )

    def panel(self, loans_df: DataFrame, months: MonthRange | None = None) -> DataFrame:
        return with_weights(
            monthly_observations(self.history, loans_df, self._hot_loans, months)
        )

    def reports(self, loans_df: DataFrame, *, repeats: bool = True) -> DataFrame:
        return monthly_reports(self.history, loans_df, self._hot_loans, repeats=repeats)

    def table(self, name: str) -> DataFrame:
        def get_loans_with_ids() -> DataFrame:
            return enrich.with_loan_id(
                self.loans(detail=LoanDetailLevel.TERMS)
            ).withColumnRenamed("id", "loan_id")

        table_builders = {
            "loans": lambda: self.loans(detail=LoanDetailLevel.ALL),
            "monthly_observations": lambda: self.panel(get_loans_with_ids()),
            "zero_balance_monthly_observations": lambda: terminations(
                self.history, get_loans_with_ids()
            ),
            "fannie_harp_mapping": lambda: self.staged("fannie_harp_mapping"),
            "agencies": lambda: agency_table(self.spark),
            "hpi_indexes": lambda: self.hpi_indexes.withColumnRenamed(
                "hpi_index_id", "id"
            ),
            "hpi_values": lambda: self.hpi_values,
            "mortgage_rates": lambda: self.mortgage_rates.withColumnRenamed(
                "rate_month", "month"
            ),
            "raw_msa_county_mappings": lambda: self.staged("msa_counties"),
            "servicers": lambda: self._lenders,
        }
        return table_builders[name]().select(*schemas.TABLES[name])

    @property
    def _shuffle_key(self) -> list[str]:
        # Spark drops a constant agency from join keys but not from other keys, which would cause a second shuffle.
        return LOAN_KEY if len(self.agencies) > 1 else ["loan_sequence_number"]

    @cached_property
    def _monthly_hpi(self) -> DataFrame:
        return broadcast_if_small(
            checkpoint(house_prices.interpolate_hpi(self.hpi_quarters()))
        )

    @cached_property
    def _condensed(self) -> DataFrame:
        return materialize_to_scratch(
            condensed_history(self.history, [*LOAN_KEY, "batch"]), "condensed-history"
        )

    @cached_property
    def _lenders(self) -> DataFrame:
        return broadcast_if_small(
            checkpoint(new_lenders(self.loan_rows, self._condensed))
        )

    @cached_property
    def _hot_loans(self) -> HotKeys:
        return HotKeys.find(self.history, LOAN_KEY).in_bounded_tasks(*self._shuffle_key)


class StoredBook(Book):
    """A point-in-time snapshot of a warehouse's book. Batches loaded or replaced later are not visible."""

    key = ["loan_id", "agency_id"]

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._as_of = warehouse.log.entries()

    @cached_property
    def history(self) -> DataFrame:
        return self.table("monthly_observations")

    @cached_property
    def hpi_indexes(self) -> DataFrame:
        return self._lookup("hpi_indexes", layouts.HPI_INDEXES, ["hpi_index_id"])

    @cached_property
    def hpi_values(self) -> DataFrame:
        return self._lookup("hpi_values", layouts.HPI_VALUES, ["hpi_index_id", "date"])

    @cached_property
    def mortgage_rates(self) -> DataFrame:
        return self._lookup("mortgage_rates", layouts.MORTGAGE_RATES, ["rate_month"])

    def loans(
        self,
        vintages: Vintages | None = None,
        detail: LoanDetailLevel = LoanDetailLevel.OUTCOMES,
    ) -> DataFrame:
        return filter_by_vintage(self._loans, vintages)

    def panel(self, loans_df: DataFrame, months: MonthRange | None = None) -> DataFrame:
        # A vintage spans only a few batches. Joining on the batch names, of which the load log has at most a few
        # hundred, lets Spark prune the partitions of all other batches.
        history_df = self.history.join(
            F.broadcast(loans_df.select("batch").distinct()), "batch", "left_semi"
        )
        if months:
            history_df = history_df.where(F.col("date").between(*months))
        # Both sides come directly from a shuffle, which lets AQE's skew join optimization split hot loans.
        keyed_loans_df = loans_df.withColumn("loan_id", F.col("id")).hint("merge")
        return with_weights(
            history_df.drop("agency_id", "batch").join(keyed_loans_df, "loan_id")
        )

    def reports(self, loans_df: DataFrame, *, repeats: bool = True) -> DataFrame:
        hot_loans = HotKeys.find(self.history, ["loan_id"]).in_bounded_tasks("loan_id")
        return monthly_reports(self.history, loans_df, hot_loans, repeats=repeats)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name, self._as_of)

    @cached_property
    def _loans(self) -> DataFrame:
        keyed_loans_df = self.table("loans").withColumn("loan_id", F.col("id"))
        return with_lender_names(keyed_loans_df, self.warehouse.lookup("servicers"))

    def _lookup(
        self, name: str, fields: layouts.Fields, keys: Sequence[str]
    ) -> DataFrame:
        """Read a lookup table, taking each column's minimum per key so that duplicate keys cannot fan out joins."""
        lookup_df = self.warehouse.lookup(name).toDF(*fields)
        return lookup_df.groupBy(*keys).agg(
            *[F.min(column).alias(column) for column in fields if column not in keys]
        )


def open_book(spark: SparkSession, folder: str) -> Book:
    """Open the book in ``folder``, which contains either a warehouse or a set of staged tables."""
    warehouse = Warehouse(spark, folder)
    return StoredBook(warehouse) if warehouse.exists() else StagedBook(spark, folder)
