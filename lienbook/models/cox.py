"""Fit a Cox proportional-hazards model to loan-months (Cox 1972), using Efron's (1977) method for ties.

Each row covers one month of a loan's life, so the risk set at an age is simply the rows with that ``loan_age``. Each
Newton step is therefore a single aggregation with no sort or join, and only a few sums per age reach the driver.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lienbook.models.newton import (
    CONVERGED,
    MAX_STEPS,
    OptimizerState,
    Likelihood,
    maximize,
    product_sum_exprs,
    to_symmetric_matrix,
)
from lienbook.storage import files
from lienbook.storage.scratch import cached

log = logging.getLogger(__name__)

TOO_FEW_EVENTS = "too few events"

# Aggregates are collected per loan age, so cap its cardinality. More distinct ages than this cannot be month counts.
MAX_AGES = 50_000

_QUADRATURE_POINTS = 16

# A risk set is recentred when the absolute value of its maximum score exceeds this threshold.
_SAFE_SCORE = 20


class InvalidModelError(ValueError):
    """Raised when a model file is missing, unreadable or incompatible with the job."""


@dataclass(frozen=True)
class CoxModel:
    """The result of a Cox fit. If the fit failed, ``status`` gives the reason and the estimates are ``None``.

    ``log_event_rate``, if computed, is the log of the number of training events per unit of relative risk.
    """

    terms: list[str]
    means: list[float | None]
    row_count: int
    events: int
    status: str
    null_log_likelihood: float | None = None
    log_likelihood: float | None = None
    score_statistic: float | None = None
    coefficients: list[float] | None = None
    covariance: list[list[float]] | None = None
    log_event_rate: float | None = None

    @property
    def fitted(self) -> bool:
        """Whether the fit converged to a unique finite maximum."""
        return self.status == CONVERGED

    def estimates(self) -> list[tuple[str, float | None, float | None]]:
        """Return each term with its coefficient and standard error."""
        if not self.fitted:
            return [(term, None, None) for term in self.terms]
        return list(
            zip(
                self.terms,
                self.coefficients,
                np.sqrt(np.diag(self.covariance)).tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))
        log.info("saved the hazard model as %s", path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CoxModel:
        """Load a model written by :meth:`save`, or raise :class:`InvalidModelError`."""
        if not files.exists(spark, path):
            raise InvalidModelError(f"there is no saved model at {path}")
        try:
            model = cls(**json.loads(files.read_text(spark, path)))
            is_valid = not model.fitted or all(
                len(values) == len(model.terms) and np.isfinite(values).all()
                for values in (model.means, model.coefficients)
            )
        except (Py4JJavaError, TypeError, ValueError) as error:
            raise InvalidModelError(
                f"{path} cannot be read as a saved model"
            ) from error
        if not is_valid:
            raise InvalidModelError(
                f"{path} lacks a mean or a coefficient for some of its terms"
            )
        return model


class _AgeTerm(NamedTuple):
    """One loan age's log-likelihood and gradient. Its information matrix is ``second_moments - squared_means``."""

    value: float
    gradient: np.ndarray
    second_moments: np.ndarray
    squared_means: np.ndarray


def fit_cox(
    df: DataFrame,
    terms: Sequence[str],
    event: str = "defaulted",
    max_steps: int = MAX_STEPS,
) -> CoxModel:
    """Fit one model to all rows. ``loan_age``, the terms and the 0/1 ``event`` column must not be null."""
    models = fit_cox_by(df, terms, F.lit(0), event, max_steps=max_steps)
    return models.get(0) or _log_fit_status(
        CoxModel(list(terms), [None] * len(terms), 0, 0, TOO_FEW_EVENTS, 0.0)
    )


def fit_cox_by(
    df: DataFrame,
    terms: Sequence[str],
    cohort_key: Column,
    event: str = "defaulted",
    min_events: int = 1,
    max_steps: int = MAX_STEPS,
) -> dict[Any, CoxModel]:
    """Fit one model per value of a non-null, low-cardinality ``cohort_key``. All fits share each pass over the data."""
    with cached(_design(df, terms, cohort_key, event)) as design_df:
        cohorts = (
            design_df.groupBy("cohort")
            .agg(
                F.expr("string(cohort) AS label"),
                F.expr("count(*) AS row_count"),
                F.expr("count_if(is_event) AS events"),
                F.expr("approx_count_distinct(loan_age, 0.2) AS ages"),
                F.expr(
                    f"array({', '.join(f'avg(x{index})' for index in range(len(terms)))}) AS means"
                ),
                # Average on the log-like asinh scale so that the centre is robust to outliers.
                F.array(
                    *[
                        F.sinh(F.avg(F.signum(x) * F.asinh(F.abs(x))))
                        for x in design_df.columns[3:]
                    ]
                ).alias("centre"),
            )
            .collect()
        )
        if any(cohort.ages > MAX_AGES for cohort in cohorts):
            raise ValueError(
                f"loan_age has more than {MAX_AGES} different values; it must count months"
            )
        centres = {
            cohort.label: cohort.centre
            for cohort in cohorts
            if cohort.events >= max(min_events, 1)
        }
        states = maximize(
            _RiskSets(design_df, centres).likelihoods, centres, len(terms), max_steps
        )
    return {
        cohort.cohort: _log_fit_status(
            _build_model(terms, cohort, states.get(cohort.label))
        )
        for cohort in cohorts
    }


def likelihood_by_age(
    df: DataFrame, model: CoxModel, event: str = "defaulted"
) -> dict[int, Likelihood]:
    """Compute a fitted model's likelihood contribution for each loan age with events, in one pass over the data."""
    design_df = _design(df, model.terms, F.lit(0), event)
    [age_terms] = (
        _RiskSets(design_df, {"0": model.means})
        .efron_terms({"0": np.array(model.coefficients)})
        .values()
    )
    return {age: _sum_age_terms([term]) for age, term in age_terms.items()}


def _design(
    df: DataFrame, terms: Sequence[str], cohort_key: Column, event: str
) -> DataFrame:
    term_cols = [
        F.expr(f"double({term}) AS x{index}") for index, term in enumerate(terms)
    ]
    return df.select(
        cohort_key.alias("cohort"),
        "loan_age",
        F.expr(f"{event} = 1 AS is_event"),
        *term_cols,
    )


def _build_model(
    terms: Sequence[str], cohort: Row, state: OptimizerState | None
) -> CoxModel:
    common_args = (list(terms), cohort.means, cohort.row_count, cohort.events)
    if state is None:
        return CoxModel(*common_args, TOO_FEW_EVENTS, None if cohort.events else 0.0)
    null_likelihood = state.at_zero
    if state.status != CONVERGED:
        return CoxModel(*common_args, state.status, null_likelihood.value)
    return CoxModel(
        *common_args,
        CONVERGED,
        null_log_likelihood=null_likelihood.value,
        log_likelihood=state.best.value,
        score_statistic=float(
            null_likelihood.gradient
            @ null_likelihood.covariance()
            @ null_likelihood.gradient
        ),
        coefficients=state.point.tolist(),
        covariance=state.best.covariance().tolist(),
    )


def _log_fit_status(model: CoxModel) -> CoxModel:
    if not model.fitted:
        log.warning(
            "no hazard model for %d rows with %d events: %s",
            model.row_count,
            model.events,
            model.status,
        )
    return model


class _RiskSets:
    """Weighted risk set aggregates by cohort and loan age.

    The likelihood is invariant to how a risk set's terms are centred. Each risk set initially uses its cohort's centre.
    If an outlier would overflow ``exp(score)`` or cause a loss of precision, the risk set is recentred on its
    highest-scoring row, so that its maximum weight is 1. No row is clipped or dropped.
    """

    def __init__(self, design_df: DataFrame, centres: Mapping[str, Sequence[float]]):
        self._design = design_df
        self._centres = centres
        self._moved: dict[tuple[str, int], Sequence[float]] = {}

    def likelihoods(
        self, cohort_coefficients: Mapping[str, np.ndarray]
    ) -> dict[str, Likelihood]:
        """Evaluate each cohort's log partial likelihood and its derivatives at that cohort's coefficients."""
        return {
            label: _sum_age_terms(age_terms.values())
            for label, age_terms in self.efron_terms(cohort_coefficients).items()
        }

    def efron_terms(
        self, cohort_coefficients: Mapping[str, np.ndarray]
    ) -> dict[str, dict[int, _AgeTerm]]:
        """Compute the Efron term for each cohort and age with events. Takes one pass unless recentring is needed."""
        rows = self._sums(cohort_coefficients)
        max_scores = {
            (row.label, row.loan_age): row.peak
            for row in sorted(rows, key=lambda row: row.peak)
        }
        event_risk_sets = [(row.label, row.loan_age) for row in rows if row.is_event]
        if unstable_risk_sets := {
            risk_set
            for risk_set in event_risk_sets
            if abs(max_scores[risk_set]) > _SAFE_SCORE
        }:
            new_centres_df = (
                self._scored(cohort_coefficients)
                .groupBy(F.expr("string(cohort)"), "loan_age")
                .agg(F.max_by("raw", "score"))
            )
            self._moved |= {
                (label, age): centre
                for label, age, centre in new_centres_df.collect()
                if (label, age) in unstable_risk_sets
            }
            rows = self._sums(cohort_coefficients)

        survivor_moments_by_key = {
            (row.label, row.loan_age): np.array(row.moments)
            for row in rows
            if not row.is_event
        }
        age_terms = defaultdict(dict)
        for row in rows:
            if row.is_event:
                survivor_moments = survivor_moments_by_key.get(
                    (row.label, row.loan_age), 0.0
                )
                age_terms[row.label][row.loan_age] = _efron_term(
                    row, survivor_moments, cohort_coefficients[row.label]
                )
        return age_terms

    def _scored(self, cohort_coefficients: Mapping[str, np.ndarray]) -> DataFrame:
        """Return the given cohorts' rows with their ``raw`` terms, centred terms and ``score``."""
        num_terms = len(next(iter(cohort_coefficients.values())))
        indexes = range(num_terms)

        # Look the parameters up in a map instead of inlining them as literals. This keeps them out of the generated
        # code, so every pass reuses the code compiled for the first.
        def lookup_params(
            params_by_key: Mapping[str, list[float]], key_expr: str
        ) -> Column:
            params_map = F.from_json(
                F.lit(json.dumps(params_by_key)), "map<string, array<double>>"
            )
            return F.try_element_at(params_map, F.expr(key_expr))

        params_col = lookup_params(
            {
                label: [*self._centres[label], *coefficients]
                for label, coefficients in cohort_coefficients.items()
            },
            "string(cohort)",
        )
        overrides = {
            f"{label} {age}": [*centre, *cohort_coefficients[label]]
            for (label, age), centre in self._moved.items()
            if label in cohort_coefficients
        }
        if overrides:
            params_col = F.coalesce(
                lookup_params(overrides, "concat_ws(' ', cohort, loan_age)"), params_col
            )
        raw_expr = f"array({', '.join(f'x{i}' for i in indexes)}) AS raw"
        return (
            self._design.withColumn("own", params_col)
            .where("own IS NOT NULL")
            .selectExpr(
                "cohort",
                "loan_age",
                "is_event",
                "own",
                raw_expr,
                *[f"x{i} - own[{i}] AS x{i}" for i in indexes],
            )
            .withColumn(
                "score",
                F.expr(" + ".join(f"x{i} * own[{num_terms + i}]" for i in indexes)),
            )
        )

    def _sums(self, cohort_coefficients: Mapping[str, np.ndarray]) -> list[Row]:
        """Collect event and non-event sums per cohort and age, sorted by age: under 1,000 rows for any cohort size."""
        num_terms = len(next(iter(cohort_coefficients.values())))
        moment_exprs = [
            "sum(w)",
            *[f"sum(w * x{i})" for i in range(num_terms)],
            *product_sum_exprs("w", num_terms),
        ]
        weighted_df = self._scored(cohort_coefficients).withColumn("w", F.exp("score"))
        sums_df = weighted_df.groupBy("cohort", "loan_age", "is_event").agg(
            F.expr("string(cohort) AS label"),
            F.expr("count(*) AS row_count"),
            F.expr("max(score) AS peak"),
            F.expr(
                f"array({', '.join(f'sum(x{i})' for i in range(num_terms))}) AS term_sums"
            ),
            F.expr(f"array({', '.join(moment_exprs)}) AS moments"),
        )
        return sorted(sums_df.collect(), key=lambda row: row.loan_age)


def _efron_term(
    event_sums: Row, survivor_moments: np.ndarray, coefficients: np.ndarray
) -> _AgeTerm:
    """Compute one loan age's Efron term from its event and non-event sums.

    For the ``j``-th of ``d`` tied events, ``j / d`` of the total event weight is removed from the risk set.
    """
    num_terms = len(coefficients)
    event_moments = np.array(event_sums.moments)
    term_sums = np.array(event_sums.term_sums)
    ranks, weights = tie_quadrature(event_sums.row_count)
    risk_set_moments = survivor_moments + np.outer(
        1 - ranks / event_sums.row_count, event_moments
    )
    weighted_means = risk_set_moments[:, 1:] / risk_set_moments[:, :1]
    mean_terms = weighted_means[:, :num_terms]
    mean_products = weighted_means[:, num_terms:]
    return _AgeTerm(
        value=coefficients @ term_sums - weights @ np.log(risk_set_moments[:, 0]),
        gradient=term_sums - weights @ mean_terms,
        second_moments=to_symmetric_matrix(weights @ mean_products, num_terms),
        squared_means=(mean_terms.T * weights) @ mean_terms,
    )


def _sum_age_terms(age_terms: Iterable[_AgeTerm]) -> Likelihood:
    value, gradient, second_moments, squared_means = (
        sum(component) for component in zip(*age_terms, strict=True)
    )
    information = second_moments - squared_means
    # A term that is constant within every risk set leaves only cancellation error, which must not count as variance.
    has_variance = np.diag(information) > 1e-12 * np.diag(second_moments)
    return Likelihood(
        float(value), gradient, information * np.outer(has_variance, has_variance)
    )


def tie_quadrature(num_ties: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature ranks and weights for summing an Efron term over all ranks from 0 to ``num_ties - 1``.

    An age can have millions of tied events. The terms are smooth except just past the last rank, so the ranks are split
    into blocks that double in length away from it, and long blocks are summed with the Gauss rule for equally spaced
    points. This is accurate to double precision with at most a few hundred points.
    """
    ranks, weights = [], []
    end, length = num_ties, 2 * _QUADRATURE_POINTS
    while end > 0:
        start = max(end - length, 0)
        offsets, block_weights = _gauss_rule(end - start)
        ranks.append(start + offsets)
        weights.append(block_weights)
        end, length = start, 2 * length
    return np.concatenate(ranks), np.concatenate(weights)


def _gauss_rule(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute nodes and weights from the discrete Chebyshev polynomial recurrence (Golub and Welsch 1969)."""
    if length <= 2 * _QUADRATURE_POINTS:
        return np.arange(length, dtype=float), np.ones(length)
    degree = np.arange(1.0, _QUADRATURE_POINTS)
    off_diagonal = (
        degree / 2 * np.sqrt((float(length) ** 2 - degree**2) / (4 * degree**2 - 1))
    )
    nodes, eigenvectors = np.linalg.eigh(np.diag(off_diagonal, -1))
    return nodes + (length - 1) / 2, length * eigenvectors[0] ** 2
