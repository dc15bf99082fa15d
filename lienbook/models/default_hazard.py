"""The study's default hazard model: terms, training data preparation and scoring of outstanding loans."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.models.cox import CoxModel, fit_cox
from lienbook.models.cox_reports import with_risk
from lienbook.operators.defaults import MARKET_RATE_AT_ORIGINATION

TERMS = ("credit_score", "ccltv", "dti", "loan_purpose_r", "channel_tpo", "sato")

# Continuous terms and their chart titles. Risk is relative to a retail purchase loan with these terms at their means.
CONTINUOUS_TERMS = {
    "credit_score": "Credit score",
    "ccltv": "Current loan-to-value ratio",
    "dti": "Debt-to-income ratio",
    "sato": "Spread at origination",
}

# Loan purpose codes for refinances and channel codes for third-party origination.
REFINANCE_PURPOSES = ("C", "N")
THIRD_PARTY_CHANNELS = ("T", "C", "B")


def model_frame(exposures_df: DataFrame) -> DataFrame:
    """Filter to loan-months with no missing terms, and encode purpose and channel as binary indicators.

    All remaining rows are used: the fit is distributed, so there is no need to sample.
    """
    return _recode_categoricals(
        exposures_df.dropna(subset=["loan_age", "ccltv", "sato", "channel"]).where(
            "loan_purpose != 'U'"
        )
    )


def fit_default_model(frame: DataFrame) -> CoxModel:
    """Fit the model to a materialised :func:`model_frame` and estimate the baseline (risk 1) monthly default rate."""
    model = fit_cox(frame, TERMS)
    if not model.fitted:
        return model
    scored_df = with_risk(frame, model, CONTINUOUS_TERMS)
    # Sum risks relative to the maximum (log-sum-exp), since the maximum itself may overflow a double.
    [max_log_risk] = scored_df.agg(F.max("log_risk")).first()
    [scaled_risk_sum] = scored_df.agg(
        F.sum(F.exp(F.col("log_risk") - max_log_risk))
    ).first()
    return replace(
        model, log_event_rate=math.log(model.events / scaled_risk_sum) - max_log_risk
    )


def with_default_probability(
    outstanding_df: DataFrame, model: CoxModel, months: int = 12
) -> DataFrame:
    """Add each loan's ``risk``, monthly ``log_hazard`` and ``default_probability`` over a horizon of ``months``.

    The values depend only on the loan and the model, and are null if a term, the channel or the purpose is unknown.
    """
    term_cols = {
        "sato": F.expr(MARKET_RATE_AT_ORIGINATION),
        "loan_purpose": F.expr("nullif(loan_purpose, 'U')"),
    }
    return (
        with_risk(
            _recode_categoricals(outstanding_df.withColumns(term_cols)),
            model,
            CONTINUOUS_TERMS,
        )
        .withColumn("log_hazard", F.col("log_risk") + F.lit(model.log_event_rate))
        .withColumn("default_probability", -F.expm1(-months * F.exp("log_hazard")))
    )


def _recode_categoricals(df: DataFrame) -> DataFrame:
    recoded_df = df.withColumns(
        {
            "loan_purpose": F.expr(
                f"if(loan_purpose IN {REFINANCE_PURPOSES}, 'R', loan_purpose)"
            ),
            "channel": F.expr(f"if(channel IN {THIRD_PARTY_CHANNELS}, 'TPO', channel)"),
        }
    )
    return recoded_df.selectExpr(
        "*",
        "int(loan_purpose = 'R') AS loan_purpose_r",
        "int(channel = 'TPO') AS channel_tpo",
    )
