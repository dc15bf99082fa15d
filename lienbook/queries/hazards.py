"""Queries for the default hazard model and its diagnostics, the prepayment hazard and the origination scorecard.

If ``model_file`` is given, :func:`cox_fit` saves its model to that path, and the reports load it instead of refitting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.models import cox_reports, default_hazard, scorecard
from lienbook.models.cox import CoxModel, fit_cox, fit_cox_by
from lienbook.models.default_hazard import CONTINUOUS_TERMS, TERMS
from lienbook.operators import defaults, prepayment, quantiles
from lienbook.plans import scoring
from lienbook.plans.analysis import (
    BACKTEST_MONTHS,
    MODEL_MONTHS,
    TRACKED_MONTHS,
    TRACKED_VINTAGES,
    exposures,
)
from lienbook.plans.book import Book, LoanDetailLevel, StagedBook, open_book
from lienbook.session import run_concurrently, create_small_dataframe
from lienbook.storage.scratch import scratch_folder, materialize_to_scratch

# Typical coefficient values for mortgage default models, used to inspect risk sets without fitting a model.
TYPICAL_COEFFICIENTS = {
    "credit_score": -0.01,
    "ccltv": 0.015,
    "dti": 0.02,
    "loan_purpose_r": 0.3,
    "channel_tpo": 0.2,
    "sato": 0.1,
}

# Covariates of the per-vintage models, and the minimum number of defaults required to fit one.
VINTAGE_TERMS = ("credit_score", "ccltv", "dti", "true_spread")
MIN_VINTAGE_EVENTS = 20

# The loan book is scored as of the end of the backtest period.
SCORING_DATE = BACKTEST_MONTHS[1]

_ROW_KEY = ["agency_id", "record_id", "loan_sequence_number", "date"]


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete-case, recoded loan-months used to fit the default hazard model."""
    categorical_cols = ["loan_purpose", "channel", "loan_purpose_r", "channel_tpo"]
    model_df = default_hazard.model_frame(
        exposures(open_book(spark, folder).prepared())
    )
    return model_df.select(
        *_ROW_KEY,
        "loan_age",
        "credit_score",
        "ccltv",
        "dti",
        *categorical_cols,
        "sato",
        "defaulted",
    )


def _materialize_model_frame(spark: SparkSession, folder: str, *also: str) -> DataFrame:
    """Materialize the model columns plus those in ``also``, since fitting and reporting scan them repeatedly."""
    model_df = default_hazard.model_frame(
        exposures(open_book(spark, folder).prepared())
    )
    return materialize_to_scratch(
        model_df.select(*also, "loan_age", "defaulted", *TERMS), "model-frame"
    )


def _load_or_fit_model(model_df: DataFrame, model_file: str | None) -> CoxModel:
    return (
        CoxModel.load(model_df.sparkSession, model_file)
        if model_file
        else fit_cox(model_df, TERMS)
    )


def _scored_frame(
    spark: SparkSession, folder: str, model_file: str | None, *also: str
) -> DataFrame:
    model_df = _materialize_model_frame(spark, folder, *also)
    return cox_reports.with_risk(
        model_df, _load_or_fit_model(model_df, model_file), CONTINUOUS_TERMS
    )


def sample_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 20% sample of the at-risk loan-months, for tools that cannot handle the full dataset."""
    at_risk_df = defaults.loan_level_default_rates(
        exposures(open_book(spark, folder).prepared())
    )
    return defaults.sample_exposures(at_risk_df).drop("vintage", "previous_weight")


def covariate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 2nd and 98th percentiles and the mean of each continuous covariate."""
    return quantiles.exact_ranges(
        _materialize_model_frame(spark, folder), list(CONTINUOUS_TERMS)
    )


def approx_covariate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 2nd and 98th percentiles of each continuous covariate in a single pass."""
    return quantiles.approx_ranges(model_frame(spark, folder), list(CONTINUOUS_TERMS))


def cox_risk_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the risk set at each loan age, weighted using ``TYPICAL_COEFFICIENTS``."""
    return cox_reports.compute_risk_sets(
        _materialize_model_frame(spark, folder),
        TYPICAL_COEFFICIENTS,
        list(CONTINUOUS_TERMS),
    )


def cox_fit(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Fit and save the default hazard model, and return the saved model's coefficients."""
    path = model_file or f"{scratch_folder(spark, 'model')}/model.json"
    scoring.train_model(open_book(spark, folder), path)
    return cox_reports.coefficient_table(spark, CoxModel.load(spark, path))


def cox_summary(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return the likelihood-ratio, Wald and score tests for the default hazard model."""
    model = (
        CoxModel.load(spark, model_file)
        if model_file
        else fit_cox(_materialize_model_frame(spark, folder), TERMS)
    )
    return cox_reports.model_tests(spark, model)


def cox_proportionality(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Test the proportional hazards assumption that each covariate's effect is constant over loan age."""
    model_df = _materialize_model_frame(spark, folder)
    return cox_reports.proportionality_tests(
        model_df, _load_or_fit_model(model_df, model_file)
    )


def cox_concordance(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Compute concordance: how often a defaulting loan-month ranks above a surviving one of the same loan age."""
    return cox_reports.concordance(_scored_frame(spark, folder, model_file))


def cox_predict_risk(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Predict the relative default risk of each at-risk loan-month."""
    return _scored_frame(spark, folder, model_file, *_ROW_KEY).drop(*TERMS, "log_risk")


def hazard_multiplier_curves(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Compute the default hazard multiplier over the typical range of each continuous covariate."""
    model_df = _materialize_model_frame(spark, folder)
    model, ranges_df = run_concurrently(
        spark,
        lambda: _load_or_fit_model(model_df, model_file),
        lambda: quantiles.exact_ranges(model_df, list(CONTINUOUS_TERMS)),
    )
    return cox_reports.hazard_multiplier_curves(ranges_df, model, CONTINUOUS_TERMS)


def cox_baseline_hazard(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Compute the model's baseline default hazard and survival probability by loan age."""
    return cox_reports.baseline_hazard(_scored_frame(spark, folder, model_file))


def seller_excess_defaults(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Compare each seller's observed defaults with the number expected from its loans' risk factors."""
    return cox_reports.excess_events(
        _scored_frame(spark, folder, model_file, "seller_name"), "seller_name"
    )


def cox_backtest(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Backtest the model fitted on 2009-2010 against each month of 2011."""
    at_risk_df = exposures(
        open_book(spark, folder).prepared(),
        months=(MODEL_MONTHS[0], BACKTEST_MONTHS[1]),
    )
    model_df = materialize_to_scratch(
        default_hazard.model_frame(at_risk_df).select(
            "date", "loan_age", "defaulted", *TERMS
        ),
        "model-frame",
    )
    is_train = F.col("date").between(*MODEL_MONTHS)
    is_test = F.col("date").between(*BACKTEST_MONTHS)
    scored_df = cox_reports.with_risk(
        model_df,
        _load_or_fit_model(model_df.where(is_train), model_file),
        CONTINUOUS_TERMS,
    )
    return cox_reports.backtest(scored_df.where(is_train), scored_df.where(is_test))


def _train_and_save_model(book: Book) -> str:
    path = f"{scratch_folder(book.spark, 'model')}/model.json"
    scoring.train_model(book, path)
    return path


def score_live_book(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Use a saved model to predict the one-year default probability of each loan outstanding at the end of 2011."""
    book = open_book(spark, folder)
    output_path = f"{scratch_folder(spark, 'scores')}/rows"
    return scoring.score_book(
        book, model_file or _train_and_save_model(book), SCORING_DATE, output_path
    )


def stress_cash_flows(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Project five years of payments, defaults and losses on the end-2011 book for house price drops of up to 30%."""
    book = StagedBook(spark, folder)
    output_path = f"{scratch_folder(spark, 'cash-flows')}/rows"
    return scoring.stress_book(
        book, model_file or _train_and_save_model(book), SCORING_DATE, output_path
    )


def cox_fit_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one default hazard model per vintage, using the true rate spread, to show how default drivers changed."""
    at_risk_df = exposures(
        open_book(spark, folder).prepared(),
        TRACKED_VINTAGES,
        TRACKED_MONTHS,
        true_spread=True,
    )
    model_df = default_hazard.model_frame(at_risk_df).withColumnRenamed(
        "sato", "true_spread"
    )
    train_df = materialize_to_scratch(
        model_df.select("vintage", "loan_age", "defaulted", *VINTAGE_TERMS),
        "model-frame",
    )
    rows = [
        (vintage, term, model.row_count, model.events, coefficient, std_error)
        for vintage, model in fit_cox_by(
            train_df, VINTAGE_TERMS, F.col("vintage"), min_events=MIN_VINTAGE_EVENTS
        ).items()
        for term, coefficient, std_error in model.estimates()
    ]
    schema = "vintage int, term string, row_count bigint, events bigint, coefficient double, std_error double"
    return create_small_dataframe(spark, rows, schema)


def prepayment_hazard_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a prepayment hazard model on the full panel using credit score, current LTV and rate incentive."""
    book = open_book(spark, folder).prepared()
    panel_df = book.panel(book.loans(detail=LoanDetailLevel.PRICE_INDEX))
    model_df = prepayment.prepayment_frame(
        panel_df, book.hpi_values, book.mortgage_rates
    )
    model = fit_cox(
        materialize_to_scratch(model_df, "prepayment-frame"),
        prepayment.PREPAYMENT_TERMS,
        event="prepaid",
    )
    count_exprs = [f"{model.row_count}L AS row_count", f"{model.events}L AS events"]
    estimates_df = cox_reports.coefficient_table(spark, model)
    return estimates_df.selectExpr(
        "term", "coefficient", "std_error", "hazard_ratio", *count_exprs
    )


def origination_default_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's probability of default in its first three years, training on vintages through 2010."""
    loans_df = open_book(spark, folder).loans(
        detail=LoanDetailLevel.OUTCOMES | LoanDetailLevel.SPREAD
    )
    return scorecard.origination_default_scorecard(loans_df)
