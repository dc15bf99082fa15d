"""Train the default hazard model once, then use the saved model to score and stress-test outstanding loans."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.models import default_hazard
from lienbook.models.cash_flows import Scenarios, project_cash_flows
from lienbook.models.cox import CoxModel, InvalidModelError
from lienbook.models.default_hazard import TERMS
from lienbook.operators import collateral
from lienbook.plans.analysis import exposures
from lienbook.plans.book import Book, LoanDetailLevel, StagedBook
from lienbook.storage.scratch import materialize_to_scratch

log = logging.getLogger(__name__)

SCORE_COLUMNS = [
    "agency_id",
    "loan_sequence_number",
    "balance",
    "ccltv",
    "risk",
    "default_probability",
]


def train_model(book: Book, model_file: str) -> None:
    """Fit the default hazard model on the study's cohort, and save it with its training rate as a JSON file."""
    train_df = default_hazard.model_frame(exposures(book.prepared())).select(
        "loan_age", "defaulted", *TERMS
    )
    default_hazard.fit_default_model(
        materialize_to_scratch(train_df, "model-frame")
    ).save(book.spark, model_file)


def score_book(
    book: Book, model_file: str, as_of_date: datetime.date, output_path: str
) -> DataFrame:
    """Write the one-year default probability of each loan outstanding on a date to a new folder, and return the scores.

    The model is not refitted. Loans with a missing covariate are kept with a null score, and their count is logged.
    """
    scored_loans = _score_outstanding_loans(
        book, _load_model(book.spark, model_file), as_of_date
    )
    scores = _write_and_read_back(scored_loans.select(*SCORE_COLUMNS), output_path)
    loan_count, unscored_count = scores.agg(
        F.count("*"), F.count_if(F.isnull("risk"))
    ).first()
    level = logging.WARNING if unscored_count or not loan_count else logging.INFO
    log.log(
        level,
        "%d of the %d loans outstanding on %s could not be scored",
        unscored_count,
        loan_count,
        as_of_date,
    )
    return scores


def stress_book(
    book: Book,
    model_file: str,
    as_of_date: datetime.date,
    output_path: str,
    scenarios: Scenarios = Scenarios(),
    severity: float | None = None,
) -> DataFrame:
    """Write the projected cash flows of the loans outstanding on a date to a new folder, and return them.

    All scenarios use the same saved model. ``severity`` is the fraction of a defaulted balance that is lost. It
    defaults to the mean severity of the book's liquidations, which can only be computed from staged tables.
    """
    model = _load_model(book.spark, model_file)
    if severity is None:
        if not isinstance(book, StagedBook):
            raise ValueError(
                "a warehouse does not keep the balances that losses are measured by; give a severity"
            )
        severity = collateral.mean_severity(
            book.loans(detail=LoanDetailLevel.TERMS), book.history
        )
    return _write_and_read_back(
        project_cash_flows(
            _score_outstanding_loans(book, model, as_of_date),
            model,
            severity,
            scenarios,
        ),
        output_path,
    )


def _load_model(spark: SparkSession, model_file: str) -> CoxModel:
    model = CoxModel.load(spark, model_file)
    if model.terms != list(TERMS) or (model.fitted and model.log_event_rate is None):
        raise InvalidModelError(
            f"{model_file} is not a default hazard model with a training rate; fit it anew"
        )
    return model


def _score_outstanding_loans(
    book: Book, model: CoxModel, as_of_date: datetime.date
) -> DataFrame:
    loans = book.loans(detail=LoanDetailLevel.MARKET)
    outstanding = collateral.outstanding_loans(
        loans, book.history, book.hpi_values, as_of_date, book.key
    )
    return default_hazard.with_default_probability(outstanding, model)


def _write_and_read_back(df: DataFrame, output_path: str) -> DataFrame:
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)
