"""Build monthly national, state and metro house price indexes (HPI) from four quarterly feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lienbook.functions.months import month_start
from lienbook.functions.parsing import parse_decimal
from lienbook.session import union_by_name

NATIONAL_INDEX_ID = 0

# The feeds contain a few hundred series regardless of loan volume, so a small partition count suits any cluster.
_SERIES_PARTITIONS = 8


def state_index_ids(state_feed: DataFrame) -> DataFrame:
    """Assign sequential IDs to the feed's roughly 50 states in alphabetical order, starting at 1."""
    states = state_feed.agg(F.expr("array_sort(collect_set(state)) AS states"))
    return states.selectExpr("posexplode(states) AS (position, state)").selectExpr(
        "state", "position + 1 AS state_id"
    )


def combine_hpi_feeds(
    national: DataFrame,
    states: DataFrame,
    metro_purchase: DataFrame,
    metro_all: DataFrame,
) -> DataFrame:
    """Union the four feeds with common index IDs and keep the quarters that have a valid index level.

    The all-transactions feed includes appraisals, so it is only a fallback for metros that are entirely absent from
    the purchase-only feed. It is never used to fill gaps in a purchase-only series.
    """
    usa_index = national.where("division = 'USA'").withColumnRenamed(
        "index_po_not_seasonally_adjusted", "index_nsa"
    )
    fallback_metros = metro_all.join(metro_purchase, "cbsa", "left_anti").withColumn(
        "index_nsa", parse_decimal(F.col("index_nsa"), "double")
    )
    quarterly_hpi = union_by_name(
        [
            _normalize_feed(usa_index, str(NATIONAL_INDEX_ID), "division", "National"),
            _normalize_feed(
                states.join(state_index_ids(states), "state"),
                "state_id",
                "state",
                "State",
            ),
            _normalize_feed(metro_purchase, "cbsa", "metro_name", "MSA Purchase Only"),
            _normalize_feed(
                fallback_metros, "cbsa", "metro_name", "MSA Purchase and Refi"
            ),
        ]
    )
    # Spark sorts NaN above infinity, so the upper bound filters out both.
    return quarterly_hpi.where(
        "qtr BETWEEN 1 AND 4 AND index_nsa > 0 AND index_nsa < double('infinity')"
    )


def _normalize_feed(
    feed: DataFrame, id_expr: str, name_col: str, index_type: str
) -> DataFrame:
    return feed.selectExpr(
        f"bigint({id_expr}) AS hpi_index_id",
        f"{name_col} AS name",
        "yr",
        "qtr",
        "index_nsa",
        f"'{index_type}' AS type",
    )


def interpolate_hpi(quarterly_hpi: DataFrame) -> DataFrame:
    """Geometrically interpolate monthly levels between each index's first and last quarter.

    Each quarter is dated to the first day of its last month, and multiple levels for a quarter are reduced to their
    geometric mean. Missing quarters are interpolated; nothing is extrapolated. Every row includes its series'
    ``first_date`` and the ``name`` and ``type`` from the series' first quarter.
    """
    by_series = quarterly_hpi.repartition(_SERIES_PARTITIONS, "hpi_index_id")
    knots = by_series.groupBy(
        "hpi_index_id", F.expr("yr * 12 + qtr * 3 - 1 AS month")
    ).agg(
        _geometric_mean("index_nsa").alias("level"),
        F.expr("min(struct(name, type)) AS label"),
    )
    series_window = Window.partitionBy("hpi_index_id").orderBy("month")
    month = F.col("month")
    level = F.col("level")
    step = F.col("step")
    segments = knots.withColumns(
        {
            "length": F.nvl(F.lead(month).over(series_window) - month, F.lit(1)),
            "growth": F.nvl(F.lead(level).over(series_window) / level, F.lit(1.0)),
            "first_date": F.first(month_start(month)).over(series_window),
            "label": F.first("label").over(series_window),
        }
    )
    return segments.selectExpr("*", "explode(sequence(0, length - 1)) AS step").select(
        "hpi_index_id",
        month_start(month + step).alias("date"),
        F.expr("level * pow(growth, step / length) AS hpi"),
        "label.name",
        "label.type",
        "first_date",
    )


def _geometric_mean(column: str) -> Column:
    """Return a geometric mean aggregate. Identical values are returned as is to avoid log/exp rounding error."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.exp(F.avg(F.ln(column)))
    )


def hpi_index_catalog(monthly_hpi: DataFrame) -> DataFrame:
    """Return the name, type and first month of each index in the output of :func:`interpolate_hpi`."""
    return monthly_hpi.where("date = first_date").select(
        "hpi_index_id", "name", "type", "first_date"
    )


def with_current_hpi(df: DataFrame, hpi_values: DataFrame) -> DataFrame:
    """Add ``hpi`` by joining on index ID and ``date``. Rows with no matching index level are dropped."""
    return df.join(hpi_values, ["hpi_index_id", "date"])


def max_hpi_drawdowns(hpi_values: DataFrame) -> DataFrame:
    """Return each index's maximum drawdown as a fraction of its running peak."""
    running_peak = F.max("hpi").over(Window.partitionBy("hpi_index_id").orderBy("date"))
    drawdowns = hpi_values.withColumn("fall", 1 - F.col("hpi") / running_peak)
    return drawdowns.groupBy("hpi_index_id").agg(F.max("fall").alias("worst_fall"))
