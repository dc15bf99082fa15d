"""Origination scorecard: logistic regression of early default on loan attributes known at origination."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienbook.models.cox_reports import linear_score
from lienbook.models.newton import (
    CONVERGED,
    Likelihood,
    maximize,
    product_sum_exprs,
    to_symmetric_matrix,
)
from lienbook.storage.scratch import materialize_to_scratch

log = logging.getLogger(__name__)

SCORECARD_TERMS = ("credit_score", "oltv", "dti", "sato")


def origination_default_scorecard(
    loans_df: DataFrame, last_training_vintage: int = 2010, months: int = 36
) -> DataFrame:
    """Train on older vintages and predict each loan's probability of default within ``months`` of its first payment."""
    id_cols = ["agency_id", "loan_sequence_number", "vintage"]
    labelled_df = loans_df.dropna(subset=["vintage", *SCORECARD_TERMS]).selectExpr(
        *id_cols,
        f"vintage <= {last_training_vintage} AS in_training",
        f"if(first_serious_dq_date < add_months(first_payment_date, {months}), 1, 0) AS early_default",
        *SCORECARD_TERMS,
    )
    materialised_df = materialize_to_scratch(labelled_df, "scorecard")
    probability = fit_logistic_regression(
        materialised_df.where("in_training"), SCORECARD_TERMS, "early_default"
    )
    return materialised_df.select(
        *id_cols, "in_training", "early_default", probability.alias("probability")
    )


def fit_logistic_regression(df: DataFrame, terms: Sequence[str], label: str) -> Column:
    """Fit a binary ``label`` by maximum likelihood and return its probability expression, or null if the fit fails.

    Newton's method reaches full precision in about eight passes and distinguishes a finite maximum from separable
    data. ``df`` is read once per pass, so it should be materialised.
    """
    [means_row] = df.selectExpr(
        *[f"avg(double({term})) AS {term}" for term in terms]
    ).collect()
    means = means_row.asDict()
    num_coefficients = len(terms) + 1
    centred_cols = {
        f"x{index + 1}": linear_score({term: 1.0}, means)
        for index, term in enumerate(terms)
    }
    design_df = df.withColumns({"x0": F.lit(1.0), **centred_cols})
    sum_exprs = [
        f"sum({label} * logit - greatest(logit, 0) - log1p(exp(-abs(logit))))",
        *[f"sum(({label} - p) * x{index})" for index in range(num_coefficients)],
        *product_sum_exprs("p * (1 - p)", num_coefficients),
    ]

    def build_logit(coefficients: np.ndarray) -> Column:
        return linear_score(
            dict(zip(terms, coefficients[1:].tolist(), strict=True)), means
        ) + float(coefficients[0])

    def evaluate(
        coefficients_by_label: Mapping[str, np.ndarray],
    ) -> dict[str, Likelihood]:
        scored_df = design_df.withColumn(
            "logit", build_logit(coefficients_by_label[label])
        ).withColumn("p", F.expr("1 / (1 + exp(-logit))"))
        [row] = scored_df.selectExpr(
            *[f"zeroifnull({sum_expr})" for sum_expr in sum_exprs]
        ).collect()
        return {
            label: Likelihood(
                row[0],
                np.array(row[1 : num_coefficients + 1]),
                to_symmetric_matrix(
                    np.array(row[num_coefficients + 1 :]), num_coefficients
                ),
            )
        }

    state = maximize(evaluate, [label], num_coefficients)[label]
    if state.status != CONVERGED:
        log.warning("no model of %s: %s", label, state.status)
        return F.expr("double(NULL)")
    return 1 / (1 + F.exp(-build_logit(state.point)))
