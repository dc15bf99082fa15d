"""Ingest an agency's downloaded text files: discover the batches, validate each, and load the valid ones."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienbook.agencies import BATCH_KEY, Agency
from lienbook.operators.normalize import normalize_history, normalize_loans
from lienbook.operators.skew import SkewAwareRows
from lienbook.plans.load import (
    LOAD_COUNTS,
    ROWS_PER_LOAD,
    LoadRun,
    Release,
    batch_summary,
    group_by_capacity,
)
from lienbook.session import run_concurrently, create_small_dataframe, union_by_name
from lienbook.sources.delivery import (
    KEY_FIELDS,
    LOANS,
    MAPPING,
    MONTHLY,
    DeliveredBatch,
    find_batches,
    number_lines,
    parse_files,
    staged_rows,
)
from lienbook.storage import files
from lienbook.storage.load_log import LOADED, REJECTED
from lienbook.storage.schemas import REJECTED_LINES
from lienbook.storage.scratch import checkpoint, temporary_folder
from lienbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"

_LOAN_NUMBER_COLUMN = "loan_sequence_number"

# Approximate length of a monthly history line, used to estimate line counts from file sizes.
_BYTES_PER_LINE = 100


def load_download(
    spark: SparkSession,
    download_folder: str,
    warehouse_folder: str,
    agency: Agency,
    batch_names: Collection[str] | None = None,
    *,
    replace: bool = False,
    rows_per_load: int = ROWS_PER_LOAD,
) -> DataFrame:
    """Load all of an agency's batches, or only ``batch_names``, and return each batch's status and counts.

    A batch with a missing file is skipped. A batch with a malformed line or a conflicting loan number is rejected,
    and the offending lines are quarantined in the warehouse with their line numbers. Batches are committed in groups
    of about ``rows_per_load`` lines.

    Unless ``replace`` is set, loaded batches are not reprocessed, and rejected ones are retried only if their files
    changed or a batch was replaced. A rerun therefore processes only new, fixed or interrupted batches.
    """
    warehouse = Warehouse.open(spark, warehouse_folder)
    batches = [
        b
        for b in find_batches(spark, download_folder, agency)
        if batch_names is None or b.name in batch_names
    ]
    paths = {
        b.name: [f"{download_folder}/{path}" for path in b.files.values()]
        for b in batches
        if b.complete
    }
    fingerprints = {
        name: files.fingerprint(spark, batch_paths)
        for name, batch_paths in paths.items()
    }
    processed = (
        {}
        if replace
        else _get_processed_batch_statuses(warehouse, agency, fingerprints)
    )
    rejected = {name for name, status in processed.items() if status == REJECTED}

    batch_sizes = {
        name: sum(files.size(spark, path) for path in paths[name])
        for name in paths
        if name not in processed
    }
    run = LoadRun(warehouse) if batch_sizes else None
    for group in group_by_capacity(batch_sizes, rows_per_load * _BYTES_PER_LINE):
        with temporary_folder(spark, "lines") as temp_folder:
            parsed = _parse_batches(
                spark,
                download_folder,
                agency,
                [b for b in batches if b.name in group],
                temp_folder,
            )
            rejected |= _store_or_reject(
                run, agency, parsed, {name: fingerprints[name] for name in group}
            )

    statuses = {
        b.name: (
            SKIPPED if not b.complete else REJECTED if b.name in rejected else LOADED
        )
        for b in batches
    }
    for name, status in statuses.items():
        log.log(
            logging.INFO if status == LOADED else logging.WARNING,
            "%s %s: %s",
            agency.name,
            name,
            status,
        )
    counts_df = (
        batch_summary(warehouse)
        .where(F.col("agency_id") == agency.id)
        .select("batch", *LOAD_COUNTS)
    )
    return (
        create_small_dataframe(spark, statuses.items(), "batch string, status string")
        .join(counts_df, "batch", "left")
        .fillna(0)
    )


def _get_processed_batch_statuses(
    warehouse: Warehouse, agency: Agency, fingerprints: Mapping[str, str]
) -> dict[str, str]:
    """Return the status of each batch that is already loaded or whose previous rejection still applies."""
    loaded, rejected = set(), set()
    for entry in (
        entry for entry in warehouse.log.entries() if entry.agency_id == agency.id
    ):
        if entry.status == LOADED:
            if entry.batch in loaded:
                # The replacement may no longer contain the loan numbers that caused another batch to be rejected.
                rejected.clear()
            loaded.add(entry.batch)
        elif entry.fingerprint == fingerprints.get(entry.batch):
            rejected.add(entry.batch)
    return dict.fromkeys(rejected, REJECTED) | dict.fromkeys(loaded, LOADED)


def _parse_batches(
    spark: SparkSession,
    download_folder: str,
    agency: Agency,
    batches: Sequence[DeliveredBatch],
    temp_folder: str,
) -> dict[str, DataFrame]:
    """Parse the batches' files and add line numbers, returning one DataFrame per file role."""

    def parse(role: str) -> DataFrame:
        return number_lines(
            parse_files(spark, download_folder, agency, role, batches, temp_folder)
        )

    roles = sorted({role for batch in batches for role in batch.files})
    return dict(
        zip(
            roles,
            run_concurrently(spark, *[partial(parse, role) for role in roles]),
            strict=True,
        )
    )


def _store_or_reject(
    run: LoadRun,
    agency: Agency,
    parsed: Mapping[str, DataFrame],
    fingerprints: Mapping[str, str],
) -> set[str]:
    """Validate a group of batches, write the valid ones in a single load, and return the rejected batch names."""
    valid_by_role = {role: df.where("reason IS NULL") for role, df in parsed.items()}
    malformed_dfs = [df.where("reason IS NOT NULL") for df in parsed.values()]
    conflict_dfs = [
        _conflicting_lines(valid_by_role[role], key)
        for role in valid_by_role
        if role != MONTHLY
        for key in KEY_FIELDS[role]
    ]
    invalid_df = checkpoint(
        union_by_name(
            df.select(*REJECTED_LINES, *BATCH_KEY)
            for df in malformed_dfs + conflict_dfs
        )
    )
    rejected = {row.batch for row in invalid_df.select("batch").distinct().collect()}

    existing_loans_df = run.warehouse.table("loans").where(
        F.col("agency_id") == agency.id
    )
    conflicts_by_batch = _find_loan_number_conflicts(
        valid_by_role[LOANS],
        existing_loans_df,
        [name for name in fingerprints if name not in rejected],
    )
    rejected |= set(conflicts_by_batch)

    release = Release(
        normalize_loans(staged_rows(parsed[LOANS], agency.loan_table), agency),
        normalize_history(staged_rows(parsed[MONTHLY], agency.history_table), agency),
        (
            staged_rows(parsed[MAPPING], "fannie_harp_mapping")
            if MAPPING in parsed
            else None
        ),
    )
    run.store(
        release, [(agency.id, name) for name in fingerprints if name not in rejected]
    )
    run.reject(
        {(agency.id, name): fingerprints[name] for name in sorted(rejected)},
        union_by_name([invalid_df, *conflicts_by_batch.values()]),
    )
    return rejected


def _conflicting_lines(lines_df: DataFrame, key: str) -> DataFrame:
    """Return lines that share ``key`` within a batch but differ in content. Exact duplicates are not conflicts."""
    line_hash = F.xxhash64("line_text")
    conflicts_df = (
        lines_df.groupBy("batch", key)
        .agg((F.min(line_hash) != F.max(line_hash)).alias("differ"))
        .where("differ")
    )
    return _mark_repeated_key(
        SkewAwareRows.split(lines_df, ["batch", key])
        .join(conflicts_df, "left_semi")
        .frame(),
        key,
    )


def _find_loan_number_conflicts(
    lines_df: DataFrame, existing_loans_df: DataFrame, batch_order: Sequence[str]
) -> dict[str, DataFrame]:
    """Map each batch that must be rejected to its lines whose loan number already belongs to another batch.

    A rejected batch reserves no loan numbers, so conflicts must be resolved sequentially in ``batch_order``. Only
    numbers that appear in multiple batches are checked, and normally there are none.
    """
    loan_numbers_df = union_by_name(
        [
            lines_df.where(F.col("batch").isin(*batch_order)).selectExpr(
                _LOAN_NUMBER_COLUMN, "batch", "false AS is_stored"
            ),
            existing_loans_df.selectExpr(
                _LOAN_NUMBER_COLUMN, "batch", "true AS is_stored"
            ),
        ]
    ).distinct()
    # After deduplication, a loan number has at most two rows per batch.
    loan_window = Window.partitionBy(_LOAN_NUMBER_COLUMN)
    is_shared = F.min("batch").over(loan_window) != F.max("batch").over(loan_window)
    shared_df = checkpoint(
        loan_numbers_df.withColumn("is_shared", is_shared).where("is_shared")
    )
    overlapping_batches = {
        row.batch
        for row in shared_df.where("NOT is_stored").select("batch").distinct().collect()
    }

    accepted, conflicts_by_batch = [], {}
    batch = F.col("batch")
    is_stored = F.col("is_stored")
    for name in batch_order:
        if name in overlapping_batches:
            reserved_df = shared_df.where(
                F.when(is_stored, ~batch.isin(name, *accepted)).otherwise(
                    batch.isin(accepted)
                )
            )
            conflicts_df = shared_df.where(~is_stored & (batch == name)).join(
                reserved_df, _LOAN_NUMBER_COLUMN, "left_semi"
            )
            if not conflicts_df.isEmpty():
                conflicts_by_batch[name] = _mark_repeated_key(
                    lines_df.join(
                        conflicts_df, ["batch", _LOAN_NUMBER_COLUMN], "left_semi"
                    ),
                    _LOAN_NUMBER_COLUMN,
                )
                continue
        accepted.append(name)
    return conflicts_by_batch


def _mark_repeated_key(lines_df: DataFrame, key: str) -> DataFrame:
    return lines_df.withColumns(
        {"reason": F.lit("repeated_key"), "field_name": F.lit(key)}
    )
