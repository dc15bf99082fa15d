"""Load batches into the warehouse, committing each one atomically.

The history is scanned three times and shuffled once. The first scan pre-aggregates it to a few rows per loan, which
provide the outcomes, lender names, key violations, hot keys and batch sizes. The second selects the few termination
rows. The third feeds a single shuffle shared by the previous-month window, the join to the loans and the write.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Hashable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, BATCH_KEY, FANNIE, HARP_BATCH, LOAN_KEY
from lienbook.functions.finance import total
from lienbook.operators import enrich
from lienbook.operators.filing import BalancedFilePartitioner
from lienbook.operators.history import (
    condensed_history,
    monthly_observations,
    termination_rows,
)
from lienbook.operators.lenders import new_lenders, with_lender_ids
from lienbook.operators.quality import constraint_violations, key_violations
from lienbook.operators.skew import HotKeys
from lienbook.plans.book import StagedBook, StoredBook
from lienbook.session import run_concurrently, configured, union_by_name
from lienbook.storage import schemas
from lienbook.storage.load_log import LOADED, REJECTED, LogEntry
from lienbook.storage.scratch import materialize_to_scratch
from lienbook.storage.warehouse import REJECTED_LINES, Warehouse

log = logging.getLogger(__name__)

Batch = tuple[int, str]

# Batches are committed in groups of up to this many rows (a few gigabytes). A larger batch is loaded on its own,
# so an interruption never loses more than one batch or one such group.
ROWS_PER_LOAD = 50_000_000

# Lets a join reuse an existing partitioning on its first join key instead of reshuffling on all of them.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Lookup tables required for loading. The county lookup is only needed for maps.
MARKET_LOOKUPS = ("hpi_indexes", "hpi_values", "mortgage_rates")

_BATCH_LOAN_KEY = [*LOAN_KEY, "batch"]

# The columns of `batch_summary` that a load reports.
LOAD_COUNTS = [
    "loans",
    "original_balance",
    "defaulted_loans",
    "linked_loans",
    "indexed_loans",
    "spread_loans",
    "observations",
    "terminations",
]


class KeyViolation(ValueError):
    """Raised when rows have a missing key or would violate a uniqueness constraint."""


@dataclass(frozen=True)
class Release:
    """Normalised loan and history rows for any number of batches, with an optional Fannie HARP mapping."""

    loans: DataFrame
    history: DataFrame
    harp_mapping: DataFrame | None = None

    @classmethod
    def of(cls, book: StagedBook) -> Release:
        """Build a release from all staged data for the book's agencies."""
        mapping = (
            book.staged("fannie_harp_mapping") if FANNIE in book.agencies else None
        )
        return cls(book.loan_rows, book.history, mapping)

    def where(self, condition: Column) -> Release:
        """Filter the release by a condition on ``agency_id`` and ``batch``."""
        return replace(
            self,
            loans=self.loans.where(condition),
            history=self.history.where(condition),
        )

    @cached_property
    def condensed(self) -> DataFrame:
        """The history materialized as a few rows per loan and batch, sorted by batch for Parquet page skipping."""
        condensed_df = condensed_history(
            self.history, _BATCH_LOAN_KEY
        ).sortWithinPartitions("batch")
        return materialize_to_scratch(condensed_df, "condensed-history")

    @cached_property
    def batch_sizes(self) -> dict[Batch, int]:
        """The combined loan and history row count of each batch that has loans, ordered by batch name."""
        dfs = [
            self.loans.selectExpr(*BATCH_KEY, "1L AS reports", "true AS is_loan"),
            self.condensed,
        ]
        sizes = (
            union_by_name(dfs)
            .groupBy("batch", "agency_id")
            .agg(F.sum("reports"), F.bool_or("is_loan"))
            .collect()
        )
        loan_batches = [
            (batch, agency_id, size)
            for batch, agency_id, size, has_loans in sizes
            if has_loans
        ]
        if any(not batch for batch, *_ in loan_batches):
            raise KeyViolation("some loans name no batch")
        return {
            (agency_id, batch): size for batch, agency_id, size in sorted(loan_batches)
        }


def in_batches(batches: Collection[Batch]) -> Column:
    """Build a predicate matching the given batches, in a form that Spark can push down to the scan."""
    agency_predicates = [
        (F.col("agency_id") == agency.id)
        & F.col("batch").isin([name for id_, name in batches if id_ == agency.id])
        for agency in AGENCIES
    ]
    return reduce(lambda acc, predicate: acc | predicate, agency_predicates)


class LoadRun:
    """A single run of the load job. Each call to :meth:`store` is a separate, atomic load.

    Loans are joined only to history from the same batch, so each batch can be replaced independently.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._book = StoredBook(warehouse)
        self.number = warehouse.log.begin_run()
        self._loads = 0

    def store(
        self, release: Release, batches: Collection[Batch], *, may_clash: bool = True
    ) -> None:
        """Load the given batches of a release, replacing any previously loaded versions.

        With ``may_clash=False``, the caller guarantees that none of their loans is stored under another batch.
        """
        if not batches:
            return
        batch_filter = in_batches(batches)
        loan_rows = enrich.with_loan_id(release.loans.where(batch_filter))
        history = release.history.where(batch_filter)
        condensed = release.condensed.where(batch_filter)
        mapping = release.harp_mapping if (FANNIE.id, HARP_BATCH) in batches else None

        loans, lenders, hot_keys, sizes, *_ = run_concurrently(
            self.spark,
            lambda: materialize_to_scratch(
                self._enriched(loan_rows, condensed, mapping), "loans"
            ),
            lambda: new_lenders(
                loan_rows, condensed, self.warehouse.table("servicers")
            ),
            partial(HotKeys.of_counts, condensed, _BATCH_LOAN_KEY, F.col("reports")),
            lambda: {
                batch: size
                for batch, size in release.batch_sizes.items()
                if batch in batches
            },
            partial(_check_loan_keys, loan_rows),
            partial(_check_history_keys, condensed),
            partial(_check_mapping_keys, mapping),
            lambda: may_clash
            and self._check_not_stored_elsewhere(loan_rows, batch_filter),
        )
        loan_lookup = loans.selectExpr(
            "id AS loan_id", *_BATCH_LOAN_KEY, "original_upb"
        )
        terminations = hot_keys.split(termination_rows(history, _BATCH_LOAN_KEY))
        load_id = self._next_load_id()
        write = partial(self.warehouse.write_batches, load_id=load_id)
        write_tasks = [
            lambda: write(
                "monthly_observations",
                _partition_observations(history, loan_lookup, hot_keys, sizes),
                filed=True,
            ),
            lambda: write(
                "zero_balance_monthly_observations",
                terminations.join(loan_lookup).frame(),
            ),
            lambda: write(
                "loans", with_lender_ids(loans, self._extended_dictionary(lenders))
            ),
        ]
        if mapping is not None:
            batch_columns = {"agency_id": F.lit(FANNIE.id), "batch": F.lit(HARP_BATCH)}
            write_tasks.append(
                lambda: write(
                    "fannie_harp_mapping", mapping.distinct().withColumns(batch_columns)
                )
            )
        with configured(self.spark, _COPARTITION_SETTINGS):
            run_concurrently(self.spark, *write_tasks)
        self._commit(load_id, dict.fromkeys(batches, ""), LOADED)

    def reject(
        self, fingerprints: Mapping[Batch, str], rejected_lines: DataFrame
    ) -> None:
        """Log batches as rejected, with a fingerprint of each batch's files, and quarantine the invalid lines.

        Previously loaded versions of these batches are left unchanged.
        """
        if fingerprints:
            load_id = self._next_load_id()
            self.warehouse.write_batches(REJECTED_LINES, rejected_lines, load_id)
            self._commit(load_id, fingerprints, REJECTED)

    def _enriched(
        self, rows: DataFrame, condensed: DataFrame, mapping: DataFrame | None
    ) -> DataFrame:
        loans = enrich.with_all_outcomes(
            rows.dropDuplicates(_BATCH_LOAN_KEY), condensed, _BATCH_LOAN_KEY
        )
        loans = enrich.with_price_index(
            loans, self._book.hpi_indexes, self._book.hpi_values
        )
        loans = enrich.with_spread(loans, self._book.mortgage_rates)
        return loans if mapping is None else enrich.with_predecessor(loans, mapping)

    def _extended_dictionary(self, lenders: DataFrame) -> DataFrame:
        self.warehouse.add_lenders(lenders)
        return self.warehouse.lookup("servicers")

    def _check_not_stored_elsewhere(
        self, rows: DataFrame, batch_filter: Column
    ) -> None:
        conflicts = (
            self.warehouse.table("loans")
            .where(~batch_filter)
            .join(rows.select("id").distinct(), "id")
        )
        if conflict := conflicts.select("loan_sequence_number", "batch").head():
            raise KeyViolation(
                f"loan {conflict.loan_sequence_number} is already stored with batch {conflict.batch}"
            )

    def _next_load_id(self) -> str:
        self._loads += 1
        return f"{self.number:06d}-{self._loads:04d}"

    def _commit(
        self, load_id: str, fingerprints: Mapping[Batch, str], status: str
    ) -> None:
        entries = [
            LogEntry(*batch, status, self.number, load_id, digest)
            for batch, digest in fingerprints.items()
        ]
        self.warehouse.log.commit(load_id, entries)
        log.info("load %s %s %d batches", load_id, status, len(entries))


def _partition_observations(
    history: DataFrame,
    loans: DataFrame,
    hot_keys: HotKeys,
    batch_sizes: Mapping[Batch, int],
) -> DataFrame:
    """Build the monthly observations, partitioned by output file: first by batch, then by a hash of the loan."""
    partitioner = BalancedFilePartitioner(
        history.sparkSession, {"agency_id": "int", "batch": "string"}, batch_sizes
    )
    return monthly_observations(
        partitioner.assign(history),
        partitioner.assign(loans),
        hot_keys.within("file", partitioner.deal),
    )


def _check_loan_keys(rows: DataFrame) -> None:
    [counts] = key_violations(rows, ["id"], "loans").collect()
    if counts.null_key_rows or counts.conflicting_keys:
        raise KeyViolation(
            f"{counts.null_key_rows} loan rows have no number, and {counts.conflicting_keys} loans have differing rows"
        )


def _check_history_keys(condensed: DataFrame) -> None:
    if null_key_count := condensed.agg(F.sum("unkeyed")).first()[0]:
        raise KeyViolation(
            f"{null_key_count} history rows lack a loan number, a reporting period or a record id"
        )


def _check_mapping_keys(mapping: DataFrame | None) -> None:
    if mapping is None:
        return
    for row in union_by_name(
        key_violations(mapping, [column], column) for column in mapping.columns
    ).collect():
        if row.conflicting_keys:
            raise KeyViolation(
                f"the HARP mapping links {row.conflicting_keys} of {row.table_name} more than once"
            )


def create_from_staged(
    book: StagedBook, folder: str, lookups: Collection[str] = MARKET_LOOKUPS
) -> Warehouse:
    """Create a warehouse whose ``lookups`` come from staged tables instead of lookup files."""
    warehouse = Warehouse(book.spark, folder)
    warehouse.create({name: book.table(name) for name in lookups})
    return warehouse


def populate(
    warehouse: Warehouse,
    release: Release,
    batch_names: Collection[str] | None = None,
    *,
    resume: bool = False,
    rows_per_load: int = ROWS_PER_LOAD,
) -> None:
    """Load a release's batches in name order, optionally restricted to ``batch_names``.

    Batches are committed in groups of at most ``rows_per_load`` loan and history rows; larger ones are committed alone.
    Existing batches are overwritten, or skipped if ``resume`` is set. That is enough to recover from an interrupted
    run, because any batch missing from the load log is reprocessed.
    """
    if resume:
        completed_batches = [
            (entry.agency_id, entry.batch) for entry in warehouse.log.finished()
        ]
        release = release.where(F.isnull("batch") | ~in_batches(completed_batches))
    if batch_names is not None:
        release = release.where(F.col("batch").isin(*batch_names))
    run = LoadRun(warehouse)
    loads = list(group_by_capacity(release.batch_sizes, rows_per_load))
    # One upfront duplicate check avoids joining each load against all previously stored loans.
    may_clash = len(loads) < 2 or _has_cross_batch_duplicates(warehouse, release)
    # A load's rows may be contiguous in the staged files, so that range alone needs enough splits to use every core.
    scan_conf = {
        "spark.sql.files.minPartitionNum": str(
            len(loads) * run.spark.sparkContext.defaultParallelism
        )
    }
    with configured(run.spark, scan_conf if len(loads) > 1 else {}):
        for batches in loads:
            run.store(release, batches, may_clash=may_clash)


def _has_cross_batch_duplicates(warehouse: Warehouse, release: Release) -> bool:
    loans = union_by_name(
        df.select("id", "batch")
        for df in (warehouse.table("loans"), enrich.with_loan_id(release.loans))
    )
    return (
        not loans.groupBy("id")
        .agg(F.count_distinct("batch").alias("batches"))
        .where("batches > 1")
        .isEmpty()
    )


def group_by_capacity(sizes: Mapping[Hashable, int], capacity: int) -> Iterator[list]:
    """Yield groups of consecutive keys whose sizes total at most ``capacity``. An oversized key gets its own group."""
    group, group_size = [], 0
    for batch, size in sizes.items():
        if group and group_size + size > capacity:
            yield group
            group, group_size = [], 0
        group.append(batch)
        group_size += size
    if group:
        yield group


def batch_summary(warehouse: Warehouse) -> DataFrame:
    """Return loan totals, enrichment counts and history totals for each batch in the warehouse."""
    names = ["loans", "monthly_observations", "zero_balance_monthly_observations"]
    loans, monthly, terminations = run_concurrently(
        warehouse.spark, *[partial(warehouse.table, name) for name in names]
    )
    loan_totals = loans.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("loans"),
        total("original_upb").alias("original_balance"),
        F.count("first_serious_dq_date").alias("defaulted_loans"),
        F.count("pre_harp_loan_sequence_number").alias("linked_loans"),
        F.count("hpi_at_origination").alias("indexed_loans"),
        F.count("sato").alias("spread_loans"),
    )
    monthly_totals = monthly.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("observations"),
        total("current_upb").alias("current_balance"),
    )
    termination_totals = terminations.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("terminations")
    )
    return (
        loan_totals.join(monthly_totals, BATCH_KEY, "left")
        .join(termination_totals, BATCH_KEY, "left")
        .fillna(0)
    )


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Count null, duplicate and conflicting keys per table. The HARP mapping has two keys, so it gets two rows."""
    tables = {name: warehouse.table(name) for name in schemas.KEYS}
    harp_key = "post_harp_loan_sequence_number"
    harp_violations = key_violations(
        tables["fannie_harp_mapping"], [harp_key], f"fannie_harp_mapping.{harp_key}"
    )
    return constraint_violations(tables, schemas.KEYS).union(harp_violations)
