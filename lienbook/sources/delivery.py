"""Read and validate agency downloads: quarterly folders of pipe-delimited loan and monthly files.

This module operates on *lines*: rows of ``line_id``, ``file_path`` (relative to the download) and ``line_text``,
produced by :func:`read_lines`. Lines are parsed manually because Spark's CSV reader cannot report which field is
invalid, fails to detect short lines when columns are pruned, and accepts numbers such as ``1,250``.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienbook.agencies import BATCH_KEY, FANNIE, FREDDIE, HARP_BATCH, Agency
from lienbook.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_month_day_year,
    parse_year_month,
)
from lienbook.operators.skew import broadcast_if_small
from lienbook.session import create_small_dataframe, union_by_name
from lienbook.sources import layouts
from lienbook.sources.layouts import Fields
from lienbook.sources.staged import STAGED_TABLES
from lienbook.storage import files
from lienbook.storage.schemas import REJECTED_LINES
from lienbook.storage.scratch import checkpoint, materialize, scratch_folder

log = logging.getLogger(__name__)

LOANS = "loan"
MONTHLY = "monthly"
MAPPING = "mapping"

# Required key fields for each file role, regardless of layout.
KEY_FIELDS = {
    LOANS: ("loan_sequence_number",),
    MONTHLY: ("loan_sequence_number", "reporting_period"),
    MAPPING: tuple(layouts.FANNIE_HARP_MAPPING),
}

_DATE_PARSERS = {FANNIE: parse_month_day_year, FREDDIE: parse_year_month}

# Patterns for values guaranteed to parse: unpadded numbers that need no rounding, and days valid in every month.
_FAST_PATH_NUMBER_PATTERNS = {
    "int": "-?+[0-9]{1,9}+",
    "bigint": "-?+[0-9]{1,9}+",
    layouts.RATIO: r"-?+[0-9]{1,4}+(?:\.[0-9]{1,3}+)?+",
    layouts.MONEY: r"-?+[0-9]{1,12}+(?:\.[0-9]{1,2}+)?+",
}
_FAST_PATH_DATE_PATTERNS = {
    FANNIE: "(?:1[0-2]|0?[1-9])/(?:2[0-8]|1[0-9]|0?[1-9])/[1-9][0-9]{3}",
    FREDDIE: "[1-9][0-9]{3}(?:1[0-2]|0[1-9])",
}


@dataclass(frozen=True, eq=False)
class FileKind:
    """A kind of delivered file, defined by its agency, role, record layout and path patterns."""

    agency: Agency
    role: str
    fields: Fields
    paths: tuple[str, ...]
    separator: str = "|"

    def matches(self) -> Column:
        """Return a predicate that checks ``file_path`` against this kind's path patterns."""
        return F.rlike(
            "file_path",
            F.lit(rf"\A{self.agency.short_name}/(?:{'|'.join(self.paths)})\.txt\z"),
        )


# In quarterly paths, the quarter in the file name must match the quarter in the folder name.
FILE_KINDS = (
    FileKind(
        FANNIE,
        LOANS,
        layouts.FANNIE_ACQUISITION,
        (r"([0-9]{4}Q[1-4])/Acquisition_\1", "HARP_Files/Acquisition_HARP"),
    ),
    FileKind(
        FANNIE,
        MONTHLY,
        layouts.FANNIE_PERFORMANCE,
        (r"([0-9]{4}Q[1-4])/Performance_\1", "HARP_Files/Performance_HARP"),
    ),
    FileKind(
        FANNIE,
        MAPPING,
        layouts.FANNIE_HARP_MAPPING,
        ("HARP_Files/Loan_Mapping",),
        separator=",",
    ),
    FileKind(
        FREDDIE,
        LOANS,
        layouts.FREDDIE_ORIGINATION,
        (r"historical_data1_(Q[1-4][0-9]{4})/historical_data1_\1",),
    ),
    FileKind(
        FREDDIE,
        LOANS,
        layouts.FREDDIE_HARP_ORIGINATION,
        ("harp_historical_data1/harp_historical_data1",),
    ),
    FileKind(
        FREDDIE,
        MONTHLY,
        layouts.FREDDIE_PERFORMANCE,
        (
            r"historical_data1_(Q[1-4][0-9]{4})/historical_data1_time_\1",
            "harp_historical_data1/harp_historical_data1_time",
        ),
    ),
)


def file_kinds(agency: Agency, role: str) -> list[FileKind]:
    """Return the file kinds for an agency and role (loan, monthly or mapping)."""
    return [kind for kind in FILE_KINDS if kind.agency == agency and kind.role == role]


@dataclass(frozen=True)
class DeliveredBatch:
    """A batch's file paths, keyed by role. The batch is complete if all required files are present."""

    name: str
    files: dict[str, str]
    complete: bool


def batch_of_path() -> Column:
    """Extract the batch name (``YYYYQn`` or ``HARP``) from a recognised ``file_path``."""
    folder = F.expr("substring_index(substring_index(file_path, '/', 2), '/', -1)")
    quarter = F.regexp_replace(folder, r"\Ahistorical_data1_(Q.)(.{4})\z", "$2$1")
    return F.when(F.contains(folder, F.lit("Q")), quarter).otherwise(HARP_BATCH)


def pair_files(paths_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group recognised file paths into one row per batch, with a ``files`` map by role and a ``complete`` flag.

    ``paths_df`` must have one row per file. ``extra_aggs`` are additional per-batch aggregates and may use ``role``.
    """
    kind_exprs = [
        F.when(
            kind.matches(),
            F.expr(
                f"named_struct('agency_id', {kind.agency.id}, 'role', '{kind.role}')"
            ),
        )
        for kind in FILE_KINDS
    ]
    matched_df = paths_df.withColumn("kind", F.coalesce(*kind_exprs)).where(
        "kind IS NOT NULL"
    )
    required_file_count = (
        f"if(agency_id = {FANNIE.id} AND batch = '{HARP_BATCH}', 3, 2)"
    )
    return (
        matched_df.select("*", "kind.*", batch_of_path().alias("batch"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("map_from_entries(collect_list(struct(role, file_path))) AS files"),
            *extra_aggs,
        )
        .withColumn("complete", F.expr(f"size(files) = {required_file_count}"))
    )


def scan_quarterly_batches(lines_df: DataFrame) -> DataFrame:
    """Return one row per batch with its loan and monthly file paths, their line counts and a ``complete`` flag."""
    line_counts = [
        F.expr(f"sum(if(role = '{role}', count, 0)) AS {role}_lines")
        for role in (LOANS, MONTHLY)
    ]
    return pair_files(lines_df.groupBy("file_path").count(), *line_counts).selectExpr(
        *BATCH_KEY,
        f"files['{LOANS}'] AS loan_file",
        f"files['{MONTHLY}'] AS monthly_file",
        "loan_lines",
        "monthly_lines",
        "complete",
    )


def find_batches(
    spark: SparkSession, download_dir: str, agency: Agency
) -> list[DeliveredBatch]:
    """List an agency's downloaded batches in load order (by folder name, HARP last) without opening any files."""
    paths = [
        [path]
        for path in files.find(spark, download_dir, f"{agency.short_name}/*/*.txt")
    ]
    rows = pair_files(
        create_small_dataframe(spark, paths, "file_path string")
    ).collect()
    batches = [DeliveredBatch(row.batch, row.files, row.complete) for row in rows]
    return sorted(
        batches, key=lambda batch: (batch.name == HARP_BATCH, min(batch.files.values()))
    )


def delivered_path() -> Column:
    """Return a text source's file path relative to the download directory.

    A very large file may be delivered as a directory of the same name containing ``part-0``, ``part-1`` and so on.
    """
    return F.expr(
        "if(startswith(_metadata.file_name, 'part-'),"
        " substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3),"
        " substring_index(_metadata.file_path, '/', -3))"
    )


def strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing carriage return left by a Windows (CRLF) line ending."""
    return F.expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def read_lines(
    spark: SparkSession, download_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Read lines from the given files. Materialize the result before numbering it with :func:`number_lines`.

    Files are read in parallel splits, so at this stage ``line_id`` increases within a file but has gaps between splits.
    """
    if not paths:
        return create_small_dataframe(
            spark,
            [],
            layouts.to_ddl(STAGED_TABLES["delivery_lines"] | {"split": "int"}),
        )
    part_number = F.expr(
        "try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS bigint) AS piece"
    )
    # The low 33 bits hold the row index within a task, and a split never has more lines than bytes.
    position = F.expr(
        f"_metadata.file_block_start + (monotonically_increasing_id() & {2**33 - 1})"
    )
    return spark.read.text(
        [f"{download_dir}/{path}" for path in paths], lineSep="\n"
    ).select(
        (F.shiftleft(F.coalesce(part_number, F.lit(0)), 40) + position).alias(
            "line_id"
        ),
        delivered_path().alias("file_path"),
        strip_carriage_return("value").alias("line_text"),
        F.struct(
            part_number, "_metadata.file_name", "_metadata.file_block_start"
        ).alias("split"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_id`` with the 1-based line number within each file, regardless of how the file was split.

    ``lines_df`` must be materialized and contain every line of its files. A running sum of per-split line counts gives
    each split's starting offset, which avoids shuffling the lines themselves.
    """
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_path",
        "split",
        (running_total - F.col("lines") - F.col("first") + 1).alias("shift"),
    )
    joined_df = lines_df.join(
        broadcast_if_small(checkpoint(offsets_df)), ["file_path", "split"]
    )
    return (
        joined_df.withColumn("line_id", F.expr("line_id + shift"))
        .select(*lines_df.columns)
        .drop("split")
    )


def record_id() -> Column:
    """Build a monthly record's ID from its batch's chronological ordinal (HARP last) and its line number.

    The ID is unique within an agency and stable across reloads of the same file.
    """
    ordinal = f"if(batch = '{HARP_BATCH}', 4 * 10000, 4 * int(left(batch, 4)) + int(right(batch, 1)) - 1)"
    return F.expr(f"shiftleft(bigint({ordinal}), 40) + line_id")


def parse_lines(lines_df: DataFrame, kind: FileKind) -> DataFrame:
    """Parse the lines of one file kind into typed fields, adding ``agency_id``, ``batch`` and validation columns.

    ``reason`` is null for valid lines. Otherwise it is the first failed check of ``field_count``, ``bad_value`` (an
    unparseable number or date) and ``missing_key``, and ``field_name`` is the leftmost field that fails it.
    """
    tokenized_df = lines_df.where(kind.matches()).withColumn("pieces", _split(kind))
    typed_cols = {
        name: F.when(text != "", _parse_field(text, name, kind))
        for name, text in _extract_raw_fields(F.col("pieces"), kind).items()
    }
    # Parse fields in the same projection as validation, whose higher-order function excludes it from whole-stage
    # codegen. Otherwise they would generate a single method too large to JIT-compile, and run four times slower.
    parsed_df = tokenized_df.withColumns({**typed_cols, "fault": _validate_line(kind)})
    batch_cols = {"agency_id": F.lit(kind.agency.id), "batch": batch_of_path()}
    return _with_error_columns(parsed_df).withColumns(batch_cols).drop("pieces")


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines of recognised files that fail layout validation, with the reason and field, in a single scan."""
    error = F.coalesce(
        *[F.when(kind.matches(), _validate_line(kind)) for kind in FILE_KINDS]
    )
    return _with_error_columns(
        lines_df.withColumn("fault", error).where("fault IS NOT NULL")
    ).select(*REJECTED_LINES)


def _with_error_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumns(
        {"reason": F.get("fault", 0), "field_name": F.get("fault", 1)}
    ).drop("fault")


def _split(kind: FileKind) -> Column:
    return F.split("line_text", re.escape(kind.separator), len(kind.fields) + 1)


def _extract_raw_fields(tokens: Column, kind: FileKind) -> dict[str, Column]:
    return {name: F.get(tokens, position) for position, name in enumerate(kind.fields)}


def _parse_field(text: Column, field: str, kind: FileKind) -> Column:
    data_type = kind.fields[field]
    if data_type == "string":
        return text
    if data_type == "date":
        return _DATE_PARSERS[kind.agency](text)
    return (
        parse_decimal(text, data_type)
        if data_type.startswith("decimal")
        else parse_integer(text, data_type)
    )


def _validate_line(kind: FileKind) -> Column:
    """Return the error reason and field for ``line_text``, or null if valid. Fast-path lines skip per-field checks."""

    def find_first_error(tokens: Column) -> Column:
        raw_fields = _extract_raw_fields(tokens, kind)
        checks = [(F.size(tokens) != len(raw_fields), "'field_count'")]
        checks += [
            (
                (text != "") & F.isnull(_parse_field(text, name, kind)),
                f"'bad_value', '{name}'",
            )
            for name, text in raw_fields.items()
            if kind.fields[name] != "string"
        ]
        checks += [
            (raw_fields[name] == "", f"'missing_key', '{name}'")
            for name in KEY_FIELDS[kind.role]
        ]
        return F.coalesce(
            *[
                F.when(is_invalid, F.expr(f"array({error_sql})"))
                for is_invalid, error_sql in checks
            ]
        )

    matches_fast_path = F.rlike("line_text", F.lit(_fast_path_line_pattern(kind)))
    return F.when(
        ~matches_fast_path,
        F.get(F.transform(F.array(_split(kind)), find_first_error), 0),
    )


def _fast_path_line_pattern(kind: FileKind) -> str:
    separator = re.escape(kind.separator)
    patterns = {
        **_FAST_PATH_NUMBER_PATTERNS,
        "date": _FAST_PATH_DATE_PATTERNS[kind.agency],
        "string": f"[^{separator}]++",
    }
    required = KEY_FIELDS[kind.role]
    fields = [
        patterns[dtype] if name in required else f"(?:{patterns[dtype]})?+"
        for name, dtype in kind.fields.items()
    ]
    return rf"\A{separator.join(fields)}\z"


def parse_files(
    spark: SparkSession,
    download_dir: str,
    agency: Agency,
    role: str,
    batches: Sequence[DeliveredBatch],
    scratch_dir: str,
) -> DataFrame:
    """Parse the batches' files for a role once, materializing valid and invalid lines to a scratch Parquet table."""
    lines_df = read_lines(
        spark,
        download_dir,
        [batch.files[role] for batch in batches if role in batch.files],
    )
    parsed_df = union_by_name(
        parse_lines(lines_df, kind) for kind in file_kinds(agency, role)
    )
    if role == MONTHLY:
        # Monthly files make up nearly all of a download, and the raw text of valid lines is not needed downstream.
        parsed_df = parsed_df.withColumn(
            "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
        )
    return materialize(parsed_df, scratch_dir, f"{agency.short_name}-{role}")


def staged_rows(lines_df: DataFrame, table: str) -> DataFrame:
    """Filter parsed, numbered lines to the valid rows and select the staged table's columns."""
    return (
        lines_df.where("reason IS NULL")
        .withColumn("record_id", record_id())
        .select(*STAGED_TABLES[table])
    )


def read_files(
    spark: SparkSession, download_dir: str, agency: Agency, role: str
) -> DataFrame:
    """Read all of an agency's files for a role as typed rows with ``batch``, and log the number of rejected lines."""
    batches = find_batches(spark, download_dir, agency)
    parsed_df = parse_files(
        spark, download_dir, agency, role, batches, scratch_folder(spark, "lines")
    )
    rejected_count = parsed_df.where("reason IS NOT NULL").count()
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "refused %d lines of %s %s files",
        rejected_count,
        agency.name,
        role,
    )
    fields = {name: None for kind in file_kinds(agency, role) for name in kind.fields}
    return parsed_df.where("reason IS NULL").select(*fields, "batch")
