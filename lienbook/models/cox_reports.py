"""Cox model reports: coefficients, significance tests, relative risk scores and concordance."""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienbook.functions.finance import ratio
from lienbook.models.cox import CoxModel, likelihood_by_age
from lienbook.models.newton import Likelihood
from lienbook.models.tails import chi_square_p_value, normal_p_value
from lienbook.operators.skew import SkewAwareRows, PrecedingSum, broadcast_if_small
from lienbook.session import create_small_dataframe
from lienbook.storage.scratch import checkpoint

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964

_TIES_PER_BLOCK = 100_000

# Non-decreasing in risk, with at most about 4,000 distinct values. Nulls go in the lowest band because they sort first.
_RISK_BAND = "floor(least(greatest(log_risk, -16), 16) * 128)"


def coefficient_table(spark: SparkSession, model: CoxModel) -> DataFrame:
    """Return each term's coefficient, hazard ratio with its 95% interval, standard error, z, p-value and mean."""
    rows = [
        (
            term,
            coefficient,
            std_error,
            normal_p_value(coefficient / std_error) if model.fitted else None,
            mean,
        )
        for (term, coefficient, std_error), mean in zip(
            model.estimates(), model.means, strict=True
        )
    ]
    schema = (
        "term string, coefficient double, std_error double, p_value double, mean double"
    )
    return create_small_dataframe(spark, rows, schema).selectExpr(
        "term",
        "coefficient",
        "exp(coefficient) AS hazard_ratio",
        "std_error",
        "coefficient / std_error AS z",
        "p_value",
        f"exp(coefficient - {Z_95}D * std_error) AS lower_95",
        f"exp(coefficient + {Z_95}D * std_error) AS upper_95",
        "mean",
    )


def model_tests(spark: SparkSession, model: CoxModel) -> DataFrame:
    """Run the likelihood-ratio, Wald and score tests of the null hypothesis that all coefficients are zero."""
    statistics = dict.fromkeys(["likelihood_ratio", "wald", "score"])
    if model.fitted:
        statistics["likelihood_ratio"] = 2 * (
            model.log_likelihood - model.null_log_likelihood
        )
        statistics["wald"] = float(
            model.coefficients @ np.linalg.solve(model.covariance, model.coefficients)
        )
        statistics["score"] = model.score_statistic
    dof = len(model.terms)
    fit_summary = (
        model.row_count,
        model.events,
        model.null_log_likelihood,
        model.log_likelihood,
    )
    rows = [
        (
            test,
            statistic,
            dof,
            chi_square_p_value(statistic, dof) if model.fitted else None,
            *fit_summary,
        )
        for test, statistic in statistics.items()
    ]
    schema = """test string, statistic double, degrees_of_freedom int, p_value double,
        row_count bigint, events bigint, null_log_likelihood double, log_likelihood double"""
    return create_small_dataframe(spark, rows, schema)


def proportionality_tests(
    df: DataFrame, model: CoxModel, event: str = "defaulted"
) -> DataFrame:
    """Test the proportional-hazards assumption that effects are constant over loan age (Grambsch and Therneau 1994).

    Uses score tests for a term-by-age interaction, for each term and for ``all`` jointly, so no refit is needed.
    ``drift`` estimates how much the coefficient changes per month of age.
    """
    num_terms = len(model.terms)
    rows = [
        *[(term, None, None, 1, None) for term in model.terms],
        ("all", None, None, num_terms, None),
    ]
    age_likelihoods = likelihood_by_age(df, model, event) if model.fitted else {}
    if age_likelihoods:
        time_basis = {
            age: np.array([1.0, age - np.mean(list(age_likelihoods))])
            for age in age_likelihoods
        }
        gradient = sum(
            np.kron(time_basis[age], likelihood.gradient)
            for age, likelihood in age_likelihoods.items()
        )
        information = sum(
            np.kron(np.outer(time_basis[age], time_basis[age]), likelihood.information)
            for age, likelihood in age_likelihoods.items()
        )
        if (
            covariance := Likelihood(0.0, gradient, information).covariance()
        ) is not None:
            rows = _score_tests(
                model.terms, gradient[num_terms:], covariance[num_terms:, num_terms:]
            )
    schema = "term string, drift double, statistic double, degrees_of_freedom int, p_value double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def _score_tests(
    terms: Sequence[str], scores: np.ndarray, covariance: np.ndarray
) -> list[tuple]:
    drifts = scores / np.diag(np.linalg.inv(covariance))
    tests = [
        (term, drift, drift * score, 1)
        for term, drift, score in zip(terms, drifts, scores, strict=True)
    ]
    tests.append(("all", None, scores @ covariance @ scores, len(terms)))
    return [(*test, chi_square_p_value(*test[2:])) for test in tests]


def linear_score(
    coefficients: Mapping[str, float], centres: Mapping[str, float]
) -> Column:
    """Build the linear predictor, centring each term that has a value in ``centres``."""
    product_exprs = [
        f"double('{coefficient!r}') * (double({term}) - double('{centres.get(term) or 0.0!r}'))"
        for term, coefficient in coefficients.items()
    ]
    return F.expr(" + ".join(product_exprs))


def with_risk(
    df: DataFrame, model: CoxModel, centred_terms: Collection[str]
) -> DataFrame:
    """Add ``risk``: the hazard relative to a row with ``centred_terms`` at their means and the other terms at 0.

    An outlier's risk can overflow a double, so ``log_risk`` is also added for comparing rows.
    """
    log_risk = F.expr("double(NULL)")
    if model.fitted:
        centres = {
            term: mean
            for term, mean in zip(model.terms, model.means, strict=True)
            if term in centred_terms
        }
        log_risk = linear_score(
            dict(zip(model.terms, model.coefficients, strict=True)), centres
        )
    return df.withColumn("log_risk", log_risk).withColumn("risk", F.exp("log_risk"))


def compute_risk_sets(
    df: DataFrame,
    coefficients: Mapping[str, float],
    centred_terms: Sequence[str],
    event: str = "defaulted",
) -> DataFrame:
    """Compute each loan age's risk set size, weights, weighted means and log-likelihood at the given coefficients."""
    [centres] = df.selectExpr(
        *[f"avg(double({term})) AS {term}" for term in centred_terms]
    ).collect()
    scored_df = df.withColumn(
        "score", linear_score(coefficients, centres.asDict())
    ).withColumn("risk", F.exp("score"))
    mean_exprs = {
        f"mean_{term}": f"try_divide(sum(risk * {term}), sum(risk))"
        for term in centred_terms
    }
    risk_sets_df = _aggregate_by_age(
        scored_df,
        event,
        F.expr(f"sum(if({event} = 1, score, 0)) AS event_scores"),
        *[F.expr(f"{mean_expr} AS {name}") for name, mean_expr in mean_exprs.items()],
    )
    return _sum_over_ties(risk_sets_df, F.ln("faced")).selectExpr(
        *[
            "loan_age",
            "at_risk",
            "events",
            "weight_sum",
            "event_weight_sum",
            *mean_exprs,
        ],
        "event_scores - tie_sum AS log_likelihood",
    )


def baseline_hazard(scored_df: DataFrame, event: str = "defaulted") -> DataFrame:
    """Estimate the monthly baseline hazard (risk 1) at each age with Efron's method, and the implied survival curve."""
    hazards_df = _sum_over_ties(
        _aggregate_by_age(scored_df, event), F.expr("try_divide(1, faced)")
    )
    # The unpartitioned window is safe because there is only one row per month of loan age.
    cumulative_hazard = F.sum("tie_sum").over(Window.orderBy("loan_age"))
    return hazards_df.select(
        "loan_age",
        "at_risk",
        "events",
        F.expr("tie_sum AS hazard"),
        cumulative_hazard.alias("cumulative_hazard"),
        F.exp(-cumulative_hazard).alias("survival"),
    )


def _aggregate_by_age(
    scored_df: DataFrame, event: str, *extra_aggs: Column
) -> DataFrame:
    return scored_df.groupBy("loan_age").agg(
        F.expr("count(*) AS at_risk"),
        F.expr(f"count_if({event} = 1) AS events"),
        F.expr("sum(risk) AS weight_sum"),
        F.expr(f"sum(if({event} = 1, risk, 0)) AS event_weight_sum"),
        F.expr(f"sum(if({event} = 1, 0, risk)) AS other_weight_sum"),
        *extra_aggs,
    )


def _sum_over_ties(risk_sets_df: DataFrame, summand: Column) -> DataFrame:
    """Add ``tie_sum``: ``summand`` summed over an age's events. ``faced`` is each event's adjusted risk set weight.

    Tied events are repartitioned in blocks to avoid skew, since one age can have too many for a single task.
    """
    blocks_df = risk_sets_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(events - 1, 0), {_TIES_PER_BLOCK})) AS block",
    )
    ties_df = (
        blocks_df.repartition(
            risk_sets_df.sparkSession.sparkContext.defaultParallelism,
            "loan_age",
            "block",
        )
        .selectExpr(
            "*",
            f"explode(sequence(block, greatest(least(block + {_TIES_PER_BLOCK}, events) - 1, 0))) AS tie",
        )
        .withColumn(
            "faced",
            F.expr(
                "other_weight_sum + event_weight_sum * (1 - try_divide(tie, events))"
            ),
        )
    )
    passthrough_cols = [
        F.first(name).alias(name) for name in risk_sets_df.columns if name != "loan_age"
    ]
    tie_sum = F.sum(F.when(F.col("events") > 0, summand).otherwise(0.0))
    return ties_df.groupBy("loan_age").agg(*passthrough_cols, tie_sum.alias("tie_sum"))


def concordance_by(
    scored_df: DataFrame, group_col: str, event: str = "defaulted"
) -> DataFrame:
    """Compute concordance per ``group_col``: the share of event/non-event pairs in which the event has higher risk.

    To avoid materialising pairs, rows are counted by risk and a running total gives the non-events below each risk.
    The total is computed within narrow risk bands and then across bands, so no group needs a full sort.
    """
    risk_counts_df = scored_df.groupBy(group_col, "log_risk").agg(
        F.expr(f"count_if({event} = 1) AS events"),
        F.expr(f"count_if({event} = 0) AS survivors"),
    )
    lower_risk_count = PrecedingSum(F.col("survivors"))
    banded_rows = SkewAwareRows.split(
        checkpoint(risk_counts_df).withColumn("band", F.expr(_RISK_BAND)),
        ["band", group_col],
    )
    band_counts_df = (
        banded_rows.look_back(["log_risk"], safer=lower_risk_count)
        .frame()
        .groupBy("band", group_col)
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(survivors) AS survivors"),
            F.expr("sum(exp(log_risk) * (events + survivors)) AS total_risk"),
            F.expr("sum(events) FILTER (WHERE log_risk IS NOT NULL) AS ranked_events"),
            F.expr(
                "sum(events * safer) FILTER (WHERE log_risk IS NOT NULL) AS concordant"
            ),
            F.expr(
                "sum(events * survivors) FILTER (WHERE log_risk IS NOT NULL) AS tied"
            ),
        )
    )
    pair_counts_df = (
        band_counts_df.withColumn(
            "safer",
            lower_risk_count.over(
                lower_risk_count.value, Window.partitionBy(group_col).orderBy("band")
            ),
        )
        .groupBy(group_col)
        .agg(
            F.expr("sum(events + survivors) AS at_risk"),
            F.expr("sum(events) AS events"),
            F.expr("sum(total_risk) AS total_risk"),
            F.expr("sum(events) * sum(survivors) AS pairs"),
            F.expr("sum(concordant + ranked_events * safer) AS concordant"),
            F.expr("sum(tied) AS tied"),
        )
    )
    return pair_counts_df.withColumn("concordance", _concordance())


def concordance(scored_df: DataFrame, event: str = "defaulted") -> DataFrame:
    """Return one row with the concordance index over all event/non-event pairs of the same loan age."""
    pair_counts_df = concordance_by(scored_df, "loan_age", event).selectExpr(
        "zeroifnull(sum(pairs)) AS pairs",
        "if(count(*) = 0, 0, sum(concordant)) AS concordant",
        "if(count(*) = 0, 0, sum(tied)) AS tied",
    )
    discordant = F.expr("pairs - concordant - tied AS discordant")
    return pair_counts_df.select(
        "pairs", "concordant", discordant, "tied", _concordance().alias("concordance")
    )


def _concordance() -> Column:
    return ratio(F.expr("concordant + tied / 2"), "pairs")


def hazard_multiplier_curves(
    ranges_df: DataFrame,
    model: CoxModel,
    titles: Mapping[str, str],
    num_points: int = 500,
) -> DataFrame:
    """Compute the hazard multiplier ``y`` at evenly spaced values ``x`` across the range of each term in ``titles``."""
    rows = [
        (term, titles[term], coefficient, mean)
        for (term, coefficient, _), mean in zip(
            model.estimates(), model.means, strict=True
        )
        if term in titles
    ]
    terms_df = create_small_dataframe(
        ranges_df.sparkSession,
        rows,
        "variable string, title string, coefficient double, centre double",
    )
    return (
        ranges_df.where("row_count > 0")
        .join(terms_df, "variable")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .withColumn(
            "x",
            F.expr(
                f"if(point = {num_points - 1}, high, low + (high - low) * point / {num_points - 1})"
            ),
        )
        .selectExpr(
            "title AS variable", "point", "x", "exp(coefficient * (x - centre)) AS y"
        )
    )


def excess_events(
    scored_df: DataFrame, group_col: str, event: str = "defaulted"
) -> DataFrame:
    """Compare actual and expected events per ``group_col``, allocating each age's events in proportion to risk.

    Risks are normalised by the maximum at their age to avoid overflow, which requires reading ``scored_df`` twice.
    """
    max_risk_df = broadcast_if_small(
        checkpoint(scored_df.groupBy("loan_age").agg(F.max("log_risk").alias("peak")))
    )
    normalised_df = scored_df.join(max_risk_df, "loan_age").withColumn(
        "risk", F.expr("exp(log_risk - peak)")
    )
    group_age_df = normalised_df.groupBy(group_col, "loan_age").agg(
        F.expr("count(*) AS loan_months"),
        F.expr(f"count_if({event} = 1) AS events"),
        F.expr("sum(risk) AS risk"),
    )
    age_window = Window.partitionBy("loan_age")
    return (
        group_age_df.withColumn(
            "expected_events",
            F.col("risk")
            * ratio(F.sum("events").over(age_window), F.sum("risk").over(age_window)),
        )
        .groupBy(group_col)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("loan_months", "events", "expected_events")
            ]
        )
        .withColumn("actual_to_expected", ratio("events", "expected_events"))
    )


def backtest(
    scored_training_df: DataFrame,
    scored_holdout_df: DataFrame,
    event: str = "defaulted",
) -> DataFrame:
    """For each month the model has not seen: its events, those expected at the training rate, and the concordance."""
    [(event_rate,)] = scored_training_df.select(
        ratio(F.sum(event), F.sum("risk"))
    ).collect()
    expected_events = (F.col("total_risk") * F.lit(event_rate)).alias("expected_events")
    return concordance_by(scored_holdout_df, "date", event).select(
        "date", "at_risk", "events", expected_events, "concordance"
    )
