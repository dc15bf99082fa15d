"""Write the default study report: chart data, map files and the hazard model.

A report folder contains ``charts/<name>``, ``model/<name>`` and ``sellers`` as CSV with headers, plus ``maps/*.json``
and ``model/model.json``. Rerunning the report overwrites all of them.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.models import cox_reports
from lienbook.models.cox import CoxModel
from lienbook.models.default_hazard import (
    CONTINUOUS_TERMS,
    TERMS,
    fit_default_model,
    model_frame,
)
from lienbook.operators import defaults, geography
from lienbook.operators.quantiles import exact_ranges
from lienbook.plans.analysis import (
    PRE_CRISIS_VINTAGES,
    analysis_tables,
    read_analysis_tables,
)
from lienbook.plans.book import filter_by_vintage, open_book
from lienbook.session import run_concurrently, union_by_name
from lienbook.sources.lookups import write_delimited
from lienbook.storage import files
from lienbook.storage.scratch import checkpoint, materialize_to_scratch
from lienbook.storage.warehouse import Warehouse

_SCORE_BANDS = ["score_low_2", "score_low_1", "score_high_1", "score_high_2"]


def run_default_study(
    spark: SparkSession, book_folder: str, report_folder: str
) -> DataFrame:
    """Run the full study from staged tables or a warehouse, saving only the report. Returns the chart data."""
    book = open_book(spark, book_folder).prepared()
    return write_report(
        analysis_tables(book, collapse=True),
        book.table("raw_msa_county_mappings"),
        report_folder,
    )


def report_from_warehouse(
    spark: SparkSession, warehouse_folder: str, report_folder: str
) -> DataFrame:
    """Write the report from a warehouse's precomputed analysis tables. Returns the chart data."""
    counties = Warehouse.open(spark, warehouse_folder).table("raw_msa_county_mappings")
    return write_report(
        read_analysis_tables(spark, warehouse_folder), counties, report_folder
    )


def write_report(
    tables: Mapping[str, DataFrame], counties: DataFrame, folder: str
) -> DataFrame:
    """Write the charts, maps, seller ranking and model from the analysis tables. Returns the chart data as written."""
    county_rates = geography.county_default_rates(tables["defaults_by_msa"], counties)
    chart_data, *_ = run_concurrently(
        counties.sparkSession,
        partial(write_charts, tables, f"{folder}/charts"),
        partial(write_model, tables["loan_level_default_rates"], f"{folder}/model"),
        partial(write_state_map, tables["defaults_by_state"], f"{folder}/maps"),
        partial(write_county_maps, county_rates, f"{folder}/maps"),
        lambda: _write_table(
            defaults.seller_ranking(tables["defaults_by_seller"]),
            folder,
            "sellers",
            ["ranking"],
        ),
    )
    return chart_data


def sort_report(frame: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort a report by the given keys in ascending order, with nulls last."""
    return frame.orderBy(*[F.asc_nulls_last(key) for key in sort_keys])


def _write_table(
    frame: DataFrame, folder: str, name: str, order: Sequence[str]
) -> None:
    write_delimited(sort_report(frame, order), folder, name, ",", header=True)


def write_charts(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each descriptive chart's ``x``, ``y`` and ``plotted`` columns sorted by ``x``, and read them all back."""
    spark = tables["default_rates_by_vintage"].sparkSession
    pre_crisis = filter_by_vintage(
        tables["monthly_default_rates_by_bucket"], PRE_CRISIS_VINTAGES
    )
    balance_sums = [F.sum(name).alias(name) for name in ("defaulted_balance", "denom")]
    vintages, buckets, monthly_rates = run_concurrently(
        spark,
        partial(
            checkpoint, defaults.vintage_report(tables["default_rates_by_vintage"])
        ),
        partial(
            checkpoint,
            tables["bucketed_default_rates"]
            .groupBy("credit_score", "ccltv")
            .agg(*balance_sums),
        ),
        partial(checkpoint, defaults.default_rate_by_month(pre_crisis)),
    )
    charts = {
        "default_rate_by_vintage": _chart_points(vintages, "vintage", "default_rate"),
        "volume_by_vintage": _chart_points(vintages, "vintage", "volume_billions"),
        "credit_score_by_vintage": _chart_points(
            vintages, "vintage", "credit_score", extra=_SCORE_BANDS
        ),
        "default_curve_by_fico": _curve_points(
            defaults.default_curve_by_fico(buckets), "fico_bucket"
        ),
        "default_curve_by_ltv": _curve_points(
            defaults.default_curve_by_ltv(buckets), "current_ltv_bucket"
        ),
        "default_rate_by_month": _chart_points(
            monthly_rates, "date", "annualized_rate"
        ),
    }

    def write_chart(chart_name: str) -> DataFrame:
        _write_table(charts[chart_name], folder, chart_name, ["x"])
        written_df = spark.read.csv(
            f"{folder}/{chart_name}", charts[chart_name].schema, header=True
        )
        return written_df.selectExpr(
            f"'{chart_name}' AS chart", "string(x) AS x", "y", "plotted"
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(write_chart, chart_name) for chart_name in charts]
        )
    )


def _chart_points(
    df: DataFrame, x: str, y: str, plotted: str = "true", extra: Sequence[str] = ()
) -> DataFrame:
    return df.selectExpr(
        f"{x} AS x", f"{y} AS y", f"{plotted} AS plotted", *extra
    ).where("x IS NOT NULL")


def _curve_points(curve: DataFrame, bucket_column: str) -> DataFrame:
    return _chart_points(curve, bucket_column, "annualized_rate", plotted="above_floor")


def write_state_map(by_state: DataFrame, folder: str) -> str:
    """Write ``states.json`` and return its path."""
    [(map_json,)] = geography.state_map_json(by_state).collect()
    files.write_text(by_state.sparkSession, f"{folder}/states.json", map_json)
    return f"{folder}/states.json"


def write_county_maps(
    county_rates: DataFrame,
    folder: str,
    states: Sequence[str] = geography.MAPPED_STATES,
) -> dict[str, str]:
    """Write ``counties_<state>.json`` for each state and return the paths by state."""
    paths = {}
    for state, map_json in geography.county_map_json(county_rates, states).collect():
        paths[state] = f"{folder}/counties_{state}.json"
        files.write_text(county_rates.sparkSession, paths[state], map_json)
    return paths


def write_model(exposures: DataFrame, folder: str) -> CoxModel:
    """Fit the default hazard model and write it with its statistical tests and hazard multiplier curves.

    A failed fit is logged and still written, with empty estimates and the failure reason in ``model.json``, so
    that no stale results remain from a previous report.
    """
    spark = exposures.sparkSession
    train_df = materialize_to_scratch(
        model_frame(exposures).select("loan_age", "defaulted", *TERMS), "model-frame"
    )
    model, ranges = run_concurrently(
        spark,
        partial(fit_default_model, train_df),
        lambda: checkpoint(exact_ranges(train_df, list(CONTINUOUS_TERMS))),
    )
    model.save(spark, f"{folder}/model.json")
    curves = cox_reports.hazard_multiplier_curves(ranges, model, CONTINUOUS_TERMS)
    scored_df = cox_reports.with_risk(train_df, model, CONTINUOUS_TERMS)
    run_concurrently(
        spark,
        partial(
            _write_table,
            cox_reports.coefficient_table(spark, model),
            folder,
            "coefficients",
            ["term"],
        ),
        partial(
            _write_table,
            cox_reports.model_tests(spark, model),
            folder,
            "summary",
            ["test"],
        ),
        partial(
            _write_table, curves, folder, "hazard_multipliers", ["variable", "point"]
        ),
        lambda: _write_table(
            cox_reports.concordance(scored_df), folder, "concordance", ["pairs"]
        ),
    )
    return model
