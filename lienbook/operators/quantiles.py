"""Compute exact or approximate lower and upper quantiles of numeric columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.operators.skew import SkewAwareRows, PrecedingSum
from lienbook.session import create_small_dataframe
from lienbook.storage.scratch import checkpoint

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Maximum number of partitions whose sketches are merged in a single task.
_PARTITIONS_PER_SKETCH = 256


def approx_ranges(
    df: DataFrame, columns: Sequence[str], low: float = 0.02, high: float = 0.98
) -> DataFrame:
    """Estimate two quantiles of each column in one pass. Return one row per column, identified by ``variable``."""
    estimates = (
        _unpivot_columns(df, columns)
        .groupBy("variable")
        .agg(
            F.count("value").alias("row_count"),
            F.percentile_approx("value", [low, high], SKETCH_ACCURACY).alias("ends"),
        )
    )
    variables = create_small_dataframe(
        df.sparkSession, [[name] for name in columns], "variable string"
    )
    return variables.join(estimates, "variable", "left").selectExpr(
        "variable",
        "zeroifnull(row_count) AS row_count",
        "ends[0] AS low",
        "ends[1] AS high",
    )


def exact_ranges(
    df: DataFrame, columns: Sequence[str], low: float = 0.02, high: float = 0.98
) -> DataFrame:
    """Compute the mean and two exact quantiles of each column, interpolating linearly between adjacent values.

    Spark's ``percentile`` collects every distinct value in one task. To avoid that, a sketch first bounds each
    quantile. Values outside the bounds only need counting, and the few inside are ranked by a cumulative count.
    ``df`` is read three times, so it should be materialized.
    """
    [stats] = df.agg(
        *[
            F.struct(F.count(name), F.avg(F.col(name).cast("double")))
            for name in columns
        ]
    ).collect()
    counts = {name: count for name, (count, _) in zip(columns, stats, strict=True)}
    positions = {
        (name, tail): (counts[name] - 1) * p
        for name in columns
        for tail, p in (("low", low), ("high", high))
    }

    by_value = _clamp_to_quantile_bounds(df, positions, counts).groupBy(
        "variable", "end", "position", "value"
    )
    value_counts = checkpoint(by_value.agg(F.sum("count").alias("count")))
    ranked = (
        SkewAwareRows.split(value_counts, ["variable", "end"])
        .look_back(["value"], below=PrecedingSum(F.col("count")))
        .frame()
    )
    adjacent_values = ranked.groupBy("variable", "end", "position").agg(
        F.expr("max(value) FILTER (WHERE below <= floor(position)) AS lower"),
        F.expr("max(value) FILTER (WHERE below <= ceil(position)) AS upper"),
    )
    quantile_expr = "lower + (upper - lower) * (position - floor(position))"
    quantiles = adjacent_values.groupBy("variable").agg(
        *[
            F.expr(f"max({quantile_expr}) FILTER (WHERE `end` = '{tail}') AS {tail}")
            for tail in ("low", "high")
        ]
    )
    rows = [
        (name, *column_stats) for name, column_stats in zip(columns, stats, strict=True)
    ]
    variables = create_small_dataframe(
        df.sparkSession, rows, "variable string, row_count bigint, mean double"
    )
    return variables.join(quantiles, "variable", "left").select(
        "variable", "row_count", "low", "high", "mean"
    )


def _clamp_to_quantile_bounds(
    df: DataFrame, positions: dict[tuple[str, str], float], counts: dict[str, int]
) -> DataFrame:
    """Emit each value once per target position, clamped to bounds guaranteed to contain the values adjacent to it.

    Clamping makes most rows identical, so they are aggregated before unpivoting, with their frequency in ``count``.
    """
    probs = {name: [] for name in counts}
    bound_exprs = []
    for (name, _), position in positions.items():
        count = max(counts[name], 1)
        margin = 3 / SKETCH_ACCURACY + 2 / count
        edges_expr = f"edges[{list(probs).index(name)}]"
        lower_index = len(probs[name])
        probs[name] += [
            max(position / count - margin, 0.0),
            min(position / count + margin, 1.0),
        ]
        # A global quantile lies between the minimum and maximum of that quantile across partition groups.
        bound_exprs.append(
            f"struct(min({edges_expr}[{lower_index}]), max({edges_expr}[{lower_index + 1}]))"
        )
    sketches = [
        F.percentile_approx(F.col(name).cast("double"), probs[name], SKETCH_ACCURACY)
        for name in probs
    ]
    partition_group = F.floor(F.spark_partition_id() / _PARTITIONS_PER_SKETCH)
    group_quantiles = (
        df.withColumn("part", partition_group)
        .groupBy("part")
        .agg(F.array(*sketches).alias("edges"))
    )
    [quantile_bounds] = group_quantiles.selectExpr(*bound_exprs).collect()

    clamped_cols, stack_args = [], []
    for ((name, tail), position), bounds in zip(
        positions.items(), quantile_bounds, strict=True
    ):
        lower, upper = (
            (-math.inf, math.inf) if None in bounds.asDict().values() else bounds
        )
        clamped = F.when(
            F.isnotnull(name), F.least(F.greatest(name, F.lit(lower)), F.lit(upper))
        )
        clamped_cols.append(clamped.alias(column := f"value_{len(clamped_cols)}"))
        stack_args += [F.lit(name), F.lit(tail), F.lit(float(position)), F.col(column)]
    stacked = F.stack(F.lit(len(positions)), *stack_args).alias(
        "variable", "end", "position", "value"
    )
    return (
        df.groupBy(*clamped_cols)
        .count()
        .select(stacked, "count")
        .where("value IS NOT NULL")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    doubles = df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
    return doubles.unpivot([], list(columns), "variable", "value")
