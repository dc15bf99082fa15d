"""Build a mortgage warehouse from agency files and analyse loan defaults."""

import argparse
import datetime
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, BATCH_KEY, Agency
from lienbook.models.cash_flows import Scenarios
from lienbook.models.cox import InvalidModelError
from lienbook.plans import analysis, load, lookups, scoring, staging, study
from lienbook.plans.book import LoanDetailLevel, StagedBook, open_book
from lienbook.plans.download import load_download
from lienbook.queries.catalog import QUERIES
from lienbook.session import build_session, create_small_dataframe, union_by_name
from lienbook.storage.warehouse import Warehouse
from lienbook.streaming.ingest import DeliveryIngest, line_stream
from lienbook.streaming.job import MAX_MICRO_BATCH_BYTES, StreamJob, read_history_stream
from lienbook.streaming.loans import CurrentLoanStatus, LoanOutcomes, VintageDefaults
from lienbook.streaming.months import MonthlyDelinquency, MonthlyObservations

_HISTORY_STREAMING_JOBS = {
    "outcomes": LoanOutcomes,
    "status": CurrentLoanStatus,
    "delinquency": MonthlyDelinquency,
}
_LOAN_STREAMING_JOBS = {
    "observations": MonthlyObservations,
    "vintages": VintageDefaults,
}


def _build_hpi(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build monthly lookup files from the quarterly house price index (HPI) feeds."""
    return lookups.build_hpi_files(spark, options.feeds, options.lookups)


def _init(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a warehouse from the lookup files, or refresh its lookup tables."""
    return lookups.init_warehouse(spark, options.lookups, options.warehouse)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load downloaded agency text files into a warehouse."""

    def load_agency(agency: Agency) -> DataFrame:
        settings = {"replace": options.replace, "rows_per_load": options.rows_per_load}
        summary = load_download(
            spark,
            options.download,
            options.warehouse,
            agency,
            options.batch,
            **settings,
        )
        return summary.select(F.lit(agency.id).alias("agency_id"), "*")

    return union_by_name(map(load_agency, _select_agencies(options))).orderBy(
        *BATCH_KEY
    )


def _stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert downloaded agency text files to staged tables, with loss, servicing and coverage reports."""
    return staging.stage_download(spark, options.download, options.staged).orderBy(
        *BATCH_KEY
    )


def _stage_lookups(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert the HPI feeds, market rates and county data to staged tables."""
    return staging.stage_lookups(spark, options.feeds, options.lookups, options.staged)


def _populate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load staged Parquet tables into a warehouse."""
    release = load.Release.of(
        StagedBook(spark, options.staged, _select_agencies(options))
    )
    settings = {"resume": options.resume, "rows_per_load": options.rows_per_load}
    load.populate(
        Warehouse.open(spark, options.warehouse), release, options.batch, **settings
    )
    return _status(spark, options)


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a summary of each batch loaded into a warehouse."""
    warehouse = Warehouse.open(spark, options.warehouse)
    return (
        load.batch_summary(warehouse)
        .join(warehouse.log.finished_table(), BATCH_KEY)
        .orderBy(*BATCH_KEY)
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count key constraint violations in a warehouse's tables."""
    return load.check_keys(Warehouse.open(spark, options.warehouse))


def _rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the input lines that caused batches to be rejected."""
    return Warehouse.open(spark, options.warehouse).rejected_lines()


def _unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List orphaned directories from replaced releases and incomplete loads, which are safe to delete."""
    return create_small_dataframe(
        spark,
        zip(Warehouse.open(spark, options.warehouse).unused_folders()),
        "folder string",
    )


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the study's analysis tables in a warehouse."""
    return analysis.prepare_analysis_tables(spark, options.warehouse)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the study's charts, maps and hazard model from a prepared warehouse."""
    return study.report_from_warehouse(spark, options.warehouse, options.report)


def _study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the study end to end and write its report, without saving the analysis tables."""
    return study.run_default_study(spark, options.book, options.report)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write each outstanding loan's one-year default probability, using a saved model."""
    return scoring.score_book(
        open_book(spark, options.book), options.model, options.date, options.target
    )


def _stress(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write projected cash flows for outstanding loans under house price decline scenarios, using a saved model."""
    book = open_book(spark, options.book)
    scenarios = Scenarios(options.price_falls, options.months, options.prepayment_rate)
    cash_flows = scoring.stress_book(
        book, options.model, options.date, options.target, scenarios, options.severity
    )
    return cash_flows.orderBy("price_fall", "months_ahead")


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against a warehouse."""
    return analysis.query_warehouse(spark, options.warehouse, options.statement)


def _queries(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the predefined queries and their descriptions."""
    return create_small_dataframe(
        spark,
        [(name, query.__doc__) for name, query in QUERIES.items()],
        "name string, returns string",
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query against a warehouse or staged tables."""
    query = QUERIES[options.name]
    if not options.model:
        return query(spark, options.book)
    if "model_file" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} does not use the default hazard model")
    return query(spark, options.book, model_file=options.model)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest new monthly text files from a download directory."""
    job = DeliveryIngest(spark, options.target)
    _run_streaming_job(
        job, line_stream(spark, options.download, options.batch_bytes), options.every
    )
    return job.summary().orderBy(*BATCH_KEY)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a table from monthly Parquet files in a landing directory."""
    if options.table in _HISTORY_STREAMING_JOBS:
        job = _HISTORY_STREAMING_JOBS[options.table](spark, options.target)
    elif options.book:
        loans = open_book(spark, options.book).loans(detail=LoanDetailLevel.TERMS)
        job = _LOAN_STREAMING_JOBS[options.table](spark, options.target, loans)
    else:
        raise SystemExit(f"the {options.table} table needs --book for its loans")
    _run_streaming_job(
        job,
        read_history_stream(
            spark, options.landing, _select_agencies(options), options.batch_bytes
        ),
        options.every,
    )
    return job.read()


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(stream, processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up(stream)


def _select_agencies(options: Namespace) -> list[Agency]:
    return [
        agency for agency in AGENCIES if options.agency in (None, agency.short_name)
    ]


# Arguments not listed here are directory paths.
_ARGUMENTS = {
    "--agency": {
        "choices": [agency.short_name for agency in AGENCIES],
        "help": "only this agency",
    },
    "--batch": {
        "action": "append",
        "help": "only this batch, such as 2006Q3 or HARP; may be repeated",
    },
    "--replace": {
        "action": "store_true",
        "help": "load batches again even if they are stored",
    },
    "--resume": {"action": "store_true", "help": "leave stored batches alone"},
    "--rows-per-load": {
        "type": int,
        "default": load.ROWS_PER_LOAD,
        "help": "rows to commit at once; 1 for each batch",
    },
    "--batch-bytes": {
        "type": int,
        "default": MAX_MICRO_BATCH_BYTES,
        "help": "bytes of input to take per micro-batch",
    },
    "--model": {
        "metavar": "FILE",
        "help": "where cox_fit saves the hazard model, and its reports read it",
    },
    "--price-falls": {
        "type": int,
        "nargs": "+",
        "default": Scenarios.price_falls,
        "help": "falls to try, in percent",
    },
    "--months": {
        "type": int,
        "default": Scenarios.months,
        "help": "how many months to project",
    },
    "--prepayment-rate": {
        "type": float,
        "default": Scenarios.prepayment_rate,
        "help": "the share prepaid each month",
    },
    "--severity": {
        "type": float,
        "help": "the share of a default that is lost; by default as in the staged tables",
    },
    "--rows": {"type": int, "default": 200, "help": "how many rows to show"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for new files this often, such as '5 minutes'",
    },
    "--book": {"help": "the warehouse or staged tables that hold the loans"},
    "book": {"help": "a warehouse or a folder of staged tables"},
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to a new Parquet folder instead of showing it",
    },
    "model": {"help": "the file in which cox_fit or the study saved the hazard model"},
    "date": {
        "type": datetime.date.fromisoformat,
        "help": "a reporting period, such as 2011-12-01",
    },
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "a name that the queries command lists",
    },
    "table": {"choices": [*_HISTORY_STREAMING_JOBS, *_LOAN_STREAMING_JOBS]},
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], Sequence[str]]
] = {
    "build-hpi": (_build_hpi, ["feeds", "lookups"]),
    "init": (_init, ["lookups", "warehouse"]),
    "load": (
        _load,
        [
            "download",
            "warehouse",
            "--agency",
            "--batch",
            "--replace",
            "--rows-per-load",
        ],
    ),
    "stage": (_stage, ["download", "staged"]),
    "stage-lookups": (_stage_lookups, ["feeds", "lookups", "staged"]),
    "populate": (
        _populate,
        ["staged", "warehouse", "--agency", "--batch", "--resume", "--rows-per-load"],
    ),
    "status": (_status, ["warehouse"]),
    "check": (_check, ["warehouse"]),
    "rejects": (_rejects, ["warehouse"]),
    "unused": (_unused, ["warehouse"]),
    "prepare": (_prepare, ["warehouse"]),
    "report": (_report, ["warehouse", "report"]),
    "study": (_study, ["book", "report"]),
    "score": (_score, ["model", "book", "date", "target"]),
    "stress": (
        _stress,
        [
            "model",
            "book",
            "date",
            "target",
            "--price-falls",
            "--months",
            "--prepayment-rate",
            "--severity",
        ],
    ),
    "sql": (_sql, ["warehouse", "statement"]),
    "queries": (_queries, []),
    "query": (_query, ["name", "book", "--model"]),
    "ingest": (_ingest, ["download", "target", "--every", "--batch-bytes"]),
    "stream": (
        _stream,
        [
            "table",
            "landing",
            "target",
            "--agency",
            "--book",
            "--every",
            "--batch-bytes",
        ],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lienbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--rows", "--output"):
            subparser.add_argument(
                argument, **_ARGUMENTS.get(argument, {"help": f"the {argument} folder"})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lienbook").setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
    except InvalidModelError as error:
        raise SystemExit(str(error)) from error
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
