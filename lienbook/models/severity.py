"""Ordinary least squares regression of loss severity for liquidated loans."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.functions.finance import ratio
from lienbook.functions.months import month_number
from lienbook.models.cox_reports import linear_score
from lienbook.models.newton import product_sum_exprs, to_symmetric_matrix
from lienbook.operators.house_prices import with_current_hpi
from lienbook.session import create_small_dataframe

log = logging.getLogger(__name__)

SEVERITY_TERMS = ("exit_ltv", "mip", "log_exposure", "months_in_default")

_FIT_SCHEMA = "term string, coefficient double, std_error double, row_count bigint, r_squared double"

# A coefficient of variation or correlation matrix eigenvalue below this is indistinguishable from rounding error.
_ROUNDING_TOLERANCE = 1e-12


def severity_frame(liquidated_df: DataFrame, hpi_df: DataFrame) -> DataFrame:
    """Return unclipped ``severity`` and terms for liquidated loans with complete data. Null ``mip`` counts as 0."""
    months_in_default = month_number("date") - month_number("first_serious_dq_date")
    exit_ltv = (
        F.col("oltv")
        * ratio("exposure", "original_upb")
        * ratio("hpi_at_origination", "hpi")
    )
    terms_df = with_current_hpi(liquidated_df, hpi_df).select(
        ratio("net_loss", "exposure").alias("severity"),
        exit_ltv.alias("exit_ltv"),
        F.zeroifnull("mip").alias("mip"),
        F.ln("exposure").alias("log_exposure"),
        F.when(months_in_default < 0, 0)
        .otherwise(months_in_default)
        .alias("months_in_default"),
    )
    return terms_df.dropna()


def fit_least_squares(df: DataFrame, terms: Sequence[str], outcome: str) -> DataFrame:
    """Fit an OLS model with an intercept and return its coefficients, classical standard errors, row count and R squared.

    One pass computes the means and another the centred cross-products, so ``df`` should be materialised. The estimates
    are null if there is no unique solution or the row count does not exceed the number of coefficients.
    """
    spark = df.sparkSession
    columns = [*terms, outcome]
    coefficient_names = ["intercept", *terms]
    row_count, *means = df.selectExpr(
        "count(*)", *[f"avg(double({name}))" for name in columns]
    ).first()
    fit = None
    if row_count > len(coefficient_names):
        centres = dict(zip(columns, means, strict=True))
        centred_cols = [
            linear_score({name: 1.0}, centres).alias(f"x{index}")
            for index, name in enumerate(columns)
        ]
        sums = (
            df.select(*centred_cols)
            .selectExpr(*product_sum_exprs("1", len(columns)))
            .first()
        )
        fit = _solve_normal_equations(
            to_symmetric_matrix(np.array(sums), len(columns)),
            np.array(means),
            row_count,
        )
    if fit is None:
        log.warning(
            "no model of %s: its %d rows do not determine one", outcome, row_count
        )
        return create_small_dataframe(
            spark,
            [(name, None, None, row_count, None) for name in coefficient_names],
            _FIT_SCHEMA,
        )
    coefficients, std_errors, r_squared = fit
    estimates = zip(coefficient_names, coefficients, std_errors, strict=True)
    return create_small_dataframe(
        spark,
        [(*estimate, row_count, r_squared) for estimate in estimates],
        _FIT_SCHEMA,
    )


def _solve_normal_equations(
    cross_products: np.ndarray, means: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """Compute coefficients, standard errors and R squared from centred cross-products. The outcome must come last."""
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    ss_total = cross_products[-1, -1]
    term_means = means[:-1]
    norms = np.sqrt(np.diag(xtx))
    if (
        not np.isfinite(cross_products).all()
        or (norms <= _ROUNDING_TOLERANCE * np.abs(term_means) * row_count**0.5).any()
    ):
        return None
    scales = np.outer(norms, norms)
    if np.linalg.eigvalsh(xtx / scales)[0] <= _ROUNDING_TOLERANCE:
        return None
    xtx_inv = np.linalg.inv(xtx / scales) / scales
    slopes = xtx_inv @ xty
    ss_residual = max(ss_total - slopes @ xty, 0.0)
    variances = (
        np.append(1 / row_count + term_means @ xtx_inv @ term_means, np.diag(xtx_inv))
        * ss_residual
        / (row_count - len(means))
    )
    r_squared = 1 - ss_residual / ss_total if ss_total else None
    return (
        np.append(means[-1] - slopes @ term_means, slopes),
        np.sqrt(variances),
        r_squared,
    )
