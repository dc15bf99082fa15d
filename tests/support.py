"""Helpers for building small inputs and comparing results."""

import datetime
import io
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lienbook.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from lienbook.sources.layouts import MONEY, RATIO, Fields
from lienbook.sources.staged import STAGED_TABLES

# Lower the hot-key threshold so that small inputs exercise the skew-handling path.
LOW_HOT_KEY_THRESHOLD_CONF = {HOT_KEY_ROWS_SETTING: "200"}

# Lower the rows-per-task target so that small inputs are partitioned like large ones.
SMALL_TASKS_CONF = {TASK_ROWS_SETTING: "4000"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    MONEY: pa.decimal128(14, 2),
    RATIO: pa.decimal128(7, 3),
}


def month(year_month: str) -> datetime.date:
    """Return the first day of a month given as ``YYYY-MM``."""
    return datetime.date.fromisoformat(f"{year_month}-01")


def add_months(start: datetime.date, months: int) -> datetime.date:
    year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
    return datetime.date(year, month_index + 1, 1)


def history(loan_number: str, first_month: str, **columns: Iterable) -> list[dict]:
    """Build consecutive monthly rows for one loan from per-column values. ``loan_age`` defaults to the calendar month."""
    rows = [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    dates = [add_months(month(first_month), index) for index in range(len(rows))]
    return [
        {
            "loan_sequence_number": loan_number,
            "reporting_period": date,
            "loan_age": date.month,
        }
        | row
        for date, row in zip(dates, rows, strict=True)
    ]


def make_arrow_table(fields: Fields, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, filling missing fields with null."""
    rows = list(rows)
    assert not {name for row in rows for name in row} - set(fields)

    def coerce_value(value, data_type):
        return (
            Decimal(str(value))
            if value is not None and data_type in (MONEY, RATIO)
            else value
        )

    columns = {
        name: [coerce_value(row.get(name), data_type) for row in rows]
        for name, data_type in fields.items()
    }
    return pa.table(
        columns,
        schema=pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
        ),
    )


def write_staged(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all staged tables as Parquet; omitted tables are empty. History rows get a ``record_id`` in input order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in STAGED_TABLES.items():
        rows = [
            {
                key: value
                for key, value in {"batch": "2006Q1", "record_id": record_id}.items()
                if key in fields
            }
            | dict(row)
            for record_id, row in enumerate(tables.pop(name, []), start=1)
        ]
        pq.write_table(make_arrow_table(fields, rows), folder / f"{name}.parquet")
    assert not tables
    return str(folder)


def format_line(fields: Fields, separator: str = "|", **values) -> str:
    """Format one delimited line of a source file, leaving unspecified fields empty."""
    assert not set(values) - set(fields)
    return separator.join(
        "" if values.get(name) is None else str(values[name]) for name in fields
    )


def write_download(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of relative path to lines."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return str(folder)


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession,
    queries: Mapping[str, Callable],
    folder: str,
    conf: Mapping[str, str],
) -> dict[str, Future]:
    """Run queries concurrently, each in its own session, since planning dominates the runtime on small inputs."""

    def run_query(query: Callable) -> pa.Table:
        session = spark.newSession()
        for name, value in conf.items():
            session.conf.set(name, value)
        return query(session, folder).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Float columns are compared last, as they may have rounding errors."""
    df = df.select(list(columns)) if columns else df
    table = df.toArrow() if isinstance(df, DataFrame) else df
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    actual, expected = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_equal = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-11)
                if both_floats
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
