"""Project expected cash flows of outstanding loans under house price stress scenarios with the default hazard model."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.models.cox import CoxModel
from lienbook.session import create_small_dataframe, union_by_name

CASH_FLOW_COLUMNS = ("opening_balance", "defaulted", "interest", "principal", "prepaid")

_STEP_SCHEMA = "price_fall int, months_ahead int"


@dataclass(frozen=True)
class Scenarios:
    """Projection settings: permanent house price declines in percent, horizon in months and monthly prepayment rate."""

    price_falls: Sequence[int] = (0, 10, 20, 30)
    months: int = 60
    prepayment_rate: float = 0.01

    def __post_init__(self):
        if not self.price_falls or max(self.price_falls) >= 100:
            raise ValueError(
                "there must be a price fall to try, and each must be below 100 percent"
            )
        if self.months < 1 or not 0 <= self.prepayment_rate <= 1:
            raise ValueError(
                "a projection needs at least one month, and a prepayment rate from 0 to 1"
            )


def project_cash_flows(
    scored_df: DataFrame, model: CoxModel, severity: float | None, scenarios: Scenarios
) -> DataFrame:
    """Project total opening balance, defaults, interest, principal, prepayments and loss by scenario and month.

    ``scored_df`` holds outstanding loans with their ``log_hazard``. Loans with a score and a positive balance, rate and
    remaining term amortise with level payments. Each month's default rate depends on the stressed loan-to-value of the
    scheduled balance. The performing balance pays interest and principal before prepayments are applied. Loss is the
    defaulted balance times ``severity``.

    Each month depends on the previous one, so each task iterates over the months, vectorised across its loans, and
    emits only partial aggregates. This avoids materialising a row per loan and month.
    """
    price_falls = sorted(set(scenarios.price_falls))
    months = scenarios.months
    prepayment_rate = scenarios.prepayment_rate
    steps = list(product(price_falls, range(1, months + 1)))
    ltv_coefficient = (
        model.coefficients[model.terms.index("ccltv")] if model.fitted else 0.0
    )

    def project_batch(balance, rate, term, ltv, log_hazard) -> np.ndarray:
        totals = np.zeros((len(CASH_FLOW_COLUMNS), len(price_falls), months))
        log_growth = np.log1p(rate)
        stressed_ltv = ltv / (1 - np.array(price_falls)[:, None] / 100)
        opening, balance_factor, annuity = (
            np.tile(balance, (len(price_falls), 1)),
            np.ones_like(rate),
            np.expm1(-term * log_growth),
        )
        for month in range(months):
            next_balance_factor = (
                np.expm1(-np.maximum(term - month - 1, 0) * log_growth) / annuity
            )
            with np.errstate(over="ignore"):
                defaulted = opening * -np.expm1(
                    -np.exp(
                        log_hazard
                        + ltv_coefficient * (stressed_ltv * balance_factor - ltv)
                    )
                )
            performing = opening - defaulted
            principal = performing * (
                1
                - next_balance_factor / np.where(balance_factor > 0, balance_factor, 1)
            )
            prepaid = (performing - principal) * prepayment_rate
            totals[:, :, month] = [
                flow.sum(axis=1)
                for flow in (opening, defaulted, performing * rate, principal, prepaid)
            ]
            opening, balance_factor = (
                performing - principal - prepaid,
                next_balance_factor,
            )
        return totals.reshape(len(CASH_FLOW_COLUMNS), -1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(CASH_FLOW_COLUMNS), len(steps)))
        for batch in batches:
            totals += project_batch(*[column.to_numpy() for column in batch.columns])
        yield pa.record_batch(
            [*np.array(steps, np.int32).T, *totals],
            ["price_fall", "months_ahead", *CASH_FLOW_COLUMNS],
        )

    loans_df = scored_df.where(
        "log_hazard IS NOT NULL AND balance > 0 AND current_interest_rate > 0 AND rmm > 0"
    ).selectExpr(
        "double(balance) AS balance",
        "double(current_interest_rate) / 1200 AS rate",
        "double(rmm) AS term",
        "ccltv",
        "log_hazard",
    )
    partial_sums_df = loans_df.mapInArrow(
        aggregate_partition,
        ", ".join([_STEP_SCHEMA, *[f"{flow} double" for flow in CASH_FLOW_COLUMNS]]),
    )
    return (
        union_by_name(
            [
                partial_sums_df,
                create_small_dataframe(scored_df.sparkSession, steps, _STEP_SCHEMA),
            ]
        )
        .groupBy("price_fall", "months_ahead")
        .agg(*[F.zeroifnull(F.sum(flow)).alias(flow) for flow in CASH_FLOW_COLUMNS])
        .withColumn("loss", F.col("defaulted") * F.lit(severity))
    )
