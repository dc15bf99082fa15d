"""Naive row-by-row NumPy reference implementations of the models."""

import numpy as np
import pandas as pd


def compute_efron_likelihood(df: pd.DataFrame, terms, beta, event="defaulted"):
    """Return the log partial likelihood, gradient and information matrix, using Efron's method for tied events."""
    log_likelihood = 0.0
    gradient = np.zeros(len(terms))
    information = np.zeros((len(terms), len(terms)))
    for _, risk_set in df.groupby("loan_age"):
        x = risk_set[list(terms)].to_numpy(float)
        is_event = risk_set[event].to_numpy() == 1
        x = x - x[np.argmax(x @ beta)]
        for tie_index, event_x in enumerate(x[is_event]):
            weights = np.exp(x @ beta) * np.where(
                is_event, 1 - tie_index / is_event.sum(), 1
            )
            mean = np.average(x, axis=0, weights=weights)
            log_likelihood += event_x @ beta - np.log(weights.sum())
            gradient += event_x - mean
            information += ((x - mean).T * weights) @ (x - mean) / weights.sum()
    return log_likelihood, gradient, information


def cox(df: pd.DataFrame, terms, event="defaulted"):
    """Fit a Cox model by Newton-Raphson and return its coefficients and standard errors."""
    beta = np.zeros(len(terms))
    for _ in range(60):
        log_likelihood, gradient, information = compute_efron_likelihood(
            df, terms, beta, event
        )
        step = np.linalg.solve(information, gradient)
        while (
            step @ gradient > 1e-6
            and compute_efron_likelihood(df, terms, beta + step, event)[0]
            < log_likelihood
        ):
            step = step / 2
        beta = beta + step
        if step @ gradient < 1e-18:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    raise AssertionError("the rows have no finite maximum")


def count_concordance_pairs(df: pd.DataFrame):
    """Count concordant, discordant and tied pairs of one defaulted and one non-defaulted row."""
    risk_diffs = np.subtract.outer(
        df.risk[df.defaulted == 1].to_numpy(), df.risk[df.defaulted == 0].to_numpy()
    )
    return np.array(
        [(risk_diffs > 0).sum(), (risk_diffs < 0).sum(), (risk_diffs == 0).sum()]
    )


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit logistic regression coefficients by iteratively reweighted least squares."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        sqrt_weights = np.sqrt(p * (1 - p))
        beta = np.linalg.lstsq(
            x * sqrt_weights[:, None],
            sqrt_weights * (x @ beta) + (y - p) / sqrt_weights,
        )[0]
    return beta
