"""Delinquency metrics: roll rates, projections, spells, redefaults and delinquent loan counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lienbook.agencies import LOAN_KEY
from lienbook.functions.finance import ratio, total
from lienbook.functions.months import month_number
from lienbook.operators.history import PREPAID_CODE

# Minimum number of months past due for a delinquency to count as serious.
SERIOUS_STATUS = 2

# Maps each state of the roll-rate matrix to its output column in a projection.
STATES = {
    "current": "p_current",
    "30": "p_30",
    "60": "p_60",
    "90+": "p_90_plus",
    "prepaid": "p_prepaid",
    "ended": "p_ended",
}

# Each HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def _delinquency_state(status: str) -> Column:
    return F.expr(
        f"elt(if({status} < 0, 0, if({status} > 3, 3, {status})) + 1, 'current', '30', '60', '90+')"
    )


def delinquency_roll_rates(panel: DataFrame) -> DataFrame:
    """Compute each year's monthly transition rates between delinquency states, by count and by balance."""
    code = F.col("zero_balance_code")
    to_state = (
        F.when(code == PREPAID_CODE, "prepaid")
        .when(F.isnotnull(code), "ended")
        .otherwise(_delinquency_state("dq_status"))
    )
    transitions = (
        panel.where(
            "previous_dq_status IS NOT NULL AND coalesce(zero_balance_code, dq_status) IS NOT NULL"
        )
        .groupBy(
            F.year("date").alias("report_year"),
            _delinquency_state("previous_dq_status").alias("from_state"),
            to_state.alias("to_state"),
        )
        .agg(F.count("*").alias("moves"), total("previous_weight").alias("balance"))
    )
    from_state_window = Window.partitionBy("report_year", "from_state")
    return transitions.withColumns(
        {
            "move_share": ratio("moves", F.sum("moves").over(from_state_window)),
            "balance_share": ratio("balance", F.sum("balance").over(from_state_window)),
        }
    )


def roll_rate_projection(roll_rates: DataFrame, horizon_months: int = 36) -> DataFrame:
    """Project state distributions 1 to ``horizon_months`` months ahead, holding each year's roll rates constant.

    Each year's transition matrix has at most 24 entries, so it is collected into one row and applied repeatedly to
    each starting state. States with no observed outgoing transitions are absorbing.
    """
    matrices = roll_rates.groupBy("report_year").agg(
        F.expr(
            "map_from_entries(collect_list(struct(array(from_state, to_state), move_share))) AS shares"
        ),
        F.expr("collect_set(from_state) AS origins"),
    )
    states = F.lit(list(STATES))
    shares = F.col("shares")
    origins = F.col("origins")

    def get_transition_prob(source: Column, target: Column) -> Column:
        observed = F.zeroifnull(F.try_element_at(shares, F.array(source, target)))
        return F.when(F.array_contains(origins, source), observed).otherwise(
            (source == target).cast("double")
        )

    def advance_one_month(distribution: Column) -> Column:
        def sum_inflows(target: Column) -> Column:
            inflows = F.zip_with(
                states,
                distribution,
                lambda source, prob: prob * get_transition_prob(source, target),
            )
            return F.aggregate(inflows, F.lit(0.0), lambda acc, x: acc + x)

        return F.transform(states, sum_inflows)

    initial_distribution = F.transform(
        states, lambda state: (state == F.col("start_state")).cast("double")
    )
    distributions = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon_months)),
        F.array(initial_distribution),
        lambda acc, _: F.array_append(acc, advance_one_month(F.element_at(acc, -1))),
    )
    return (
        matrices.withColumn("start_state", F.explode(origins))
        .select(
            "report_year",
            "start_state",
            F.posexplode(distributions).alias("months_ahead", "mix"),
        )
        .where("months_ahead > 0")
        .withColumns(
            {name: F.get("mix", index) for index, name in enumerate(STATES.values())}
        )
        .drop("mix")
    )


def delinquency_spells(loan_months: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive delinquent months, with its outcome: terminated, cured or open.

    A missing month or a null status ends a spell. ``loan_months`` must be the deduplicated panel, with one row per
    loan and month, so the number of months bounds the size of each window partition.
    """
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("date")
    report = F.struct("date", "dq_status", "zero_balance_code")
    windowed = loan_months.withColumns(
        {
            "prior": F.lag(report).over(loan_window),
            "next": F.lead(report).over(loan_window),
        }
    )

    is_continuation = F.expr(
        "prior.date = add_months(date, -1) AND prior.dq_status >= 1"
    )
    next_month = F.expr("if(date = add_months(next.date, -1), next, NULL)")
    outcome = (
        F.when(
            F.isnotnull(F.nvl("zero_balance_code", next_month["zero_balance_code"])),
            "terminated",
        )
        .when(next_month["dq_status"] == 0, "cured")
        .otherwise("open")
    )
    return (
        windowed.where("dq_status >= 1")
        .withColumn(
            "start_date",
            F.max(F.when(is_continuation, None).otherwise(F.col("date"))).over(
                loan_window
            ),
        )
        .groupBy("agency_id", "loan_sequence_number", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.expr("int(count(*)) AS months"),
            F.max("dq_status").alias("worst_status"),
            F.max_by(outcome, "date").alias("outcome"),
        )
    )


def modification_redefaults(
    loans: DataFrame,
    history: DataFrame,
    key: Sequence[str] = LOAN_KEY,
    within_months: int = 12,
) -> DataFrame:
    """Compute the redefault rate within ``within_months`` of first modification, by agency and modification year."""
    is_modified = "modification_flag = 'Y'"
    is_serious = f"dq_status >= {SERIOUS_STATUS}"
    event_months = (
        history.where(f"{is_modified} OR {is_serious}")
        .groupBy(*key, month_number("date").alias("month"))
        .agg(
            F.expr(f"bool_or({is_modified}) AS modified"),
            F.expr(f"bool_or({is_serious}) AS serious"),
        )
    )
    per_loan = (
        event_months.withColumn(
            "since",
            F.expr("min(if(modified, month, NULL))").over(Window.partitionBy(*key)),
        )
        .where("since IS NOT NULL")
        .groupBy(*key, "since")
        .agg(
            F.expr(
                f"bool_or(serious AND month - since BETWEEN 1 AND {within_months}) AS redefaulted"
            )
        )
        .join(loans, list(key), "left_semi")
    )
    return (
        per_loan.groupBy("agency_id", F.expr("int(since DIV 12) AS modification_year"))
        .agg(
            F.count("*").alias("modified_loans"),
            F.count_if("redefaulted").alias("redefaulted_loans"),
        )
        .withColumn("redefault_rate", ratio("redefaulted_loans", "modified_loans"))
    )


def approx_delinquent_loans(
    loans: DataFrame, history: DataFrame, key: Sequence[str] = LOAN_KEY
) -> DataFrame:
    """Estimate distinct active and delinquent loan counts by state and year, with subtotals and a grand total.

    History is pre-aggregated to loan-years before the join to loans. Totals are computed by merging the state-year
    HyperLogLog sketches, which avoids rescanning the rows.
    """
    loan_years = history.groupBy(*key, F.year("date").alias("report_year")).agg(
        F.expr("count(*) AS months"), F.expr("bool_or(dq_status >= 1) AS behind")
    )
    loan_hash = F.xxhash64(*key)
    sketches = (
        loan_years.join(loans.hint("merge"), list(key))
        .groupBy("property_state", "report_year")
        .agg(
            F.sum("months").alias("months"),
            F.hll_sketch_agg(loan_hash, _SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(F.when(F.col("behind"), loan_hash), _SKETCH_BITS).alias(
                "delinquent"
            ),
        )
    )
    return (
        sketches.cube("property_state", "report_year")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'state_year', 'state', 'year', 'all') AS grain"
            ),
            F.sum("months").alias("loan_months"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_loans"),
            F.hll_sketch_estimate(F.hll_union_agg("delinquent")).alias(
                "delinquent_loans"
            ),
        )
        .select(
            "grain",
            "property_state",
            "report_year",
            "loan_months",
            "active_loans",
            "delinquent_loans",
        )
    )
