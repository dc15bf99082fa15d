"""End-to-end CLI tests, from loading the lookup files to generating the study report."""

import csv
import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from lienbook.cli import main
from lienbook.models.cox import TOO_FEW_EVENTS
from lienbook.models.default_hazard import TERMS
from lienbook.queries import plain_sql
from lienbook.queries.catalog import QUERIES
from lienbook.sources import lookups
from lienbook.storage.warehouse import Warehouse
from tests.rough_book import LOANS_PER_AGENCY
from tests.support import (
    assert_frames_equal,
    collect_sorted_rows,
    run_duckdb,
    write_staged,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def run_command(*args):
        output = tmp_path_factory.mktemp("command") / "result"
        main([*map(str, args), "--output", str(output)])
        return pq.read_table(output)

    return run_command


@pytest.fixture(scope="module")
def lookup_folder(rough_book, tmp_path_factory):
    """Write the lookup files in their published formats. HPI feeds with a header get an extra, unused column."""
    folder = tmp_path_factory.mktemp("lookups")
    for table, filename, separator, has_header in [
        ("hpi_national", lookups.NATIONAL_FEED_FILE, "\t", True),
        ("hpi_state", lookups.STATE_FEED_FILE, "\t", True),
        ("hpi_metro_purchase", lookups.METRO_PURCHASE_FEED_FILE, "\t", True),
        ("hpi_metro_all", lookups.METRO_ALL_FEED_FILE, "\t", False),
        ("mortgage_rates", lookups.MORTGAGE_RATES_FILE, ",", True),
        ("msa_counties", lookups.MSA_COUNTIES_FILE, ",", True),
    ]:
        extra_columns = (
            {"warning": "provisional"} if has_header and separator == "\t" else {}
        )
        rows = [
            extra_columns | row
            for row in pq.read_table(f"{rough_book}/{table}.parquet").to_pylist()
        ]
        header = [
            "year" if (table, name) == ("hpi_national", "yr") else name
            for name in rows[0]
        ]
        with (folder / filename).open("w", encoding="utf-8", newline="") as csv_file:
            csv.writer(csv_file, delimiter=separator).writerows(
                [header] * has_header + [row.values() for row in rows]
            )
    return folder


@pytest.fixture(scope="module")
def warehouse(run, rough_book, lookup_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warehouse")
    run("build-hpi", lookup_folder, lookup_folder)
    run("init", lookup_folder, folder)
    run("populate", rough_book, folder)
    run("prepare", folder)
    return folder


def read_csv(folder):
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(folder.glob("*.csv"))
    )


def test_build_hpi_rerun_overwrites_index(run, rough_book, lookup_folder, warehouse):
    hpi_levels = run("build-hpi", lookup_folder, lookup_folder)
    assert_frames_equal(
        hpi_levels, run_duckdb(rough_book, plain_sql.statement("monthly_hpi"))
    )


def test_init_round_trips_lookups_and_preserves_loans(
    run, rough_book, lookup_folder, warehouse, caplog
):
    row_counts = dict(
        collect_sorted_rows(
            run("init", lookup_folder, warehouse), "table_name", "row_count"
        )
    )
    assert (
        row_counts["agencies"],
        row_counts["loans"],
        row_counts["raw_msa_county_mappings"],
    ) == (2, 2 * LOANS_PER_AGENCY, 9)
    assert "raw_msa_county_mappings repeats 1 keys" in caplog.text
    assert_frames_equal(
        run("sql", warehouse, "FROM raw_msa_county_mappings"),
        run_duckdb(rough_book, "FROM msa_counties"),
    )
    expected_catalog = run_duckdb(rough_book, plain_sql.statement("hpi_index_catalog"))
    assert collect_sorted_rows(
        run("sql", warehouse, "FROM hpi_indexes")
    ) == collect_sorted_rows(expected_catalog)


def test_sql_resolves_tables_view_analysis_tables_and_cpr_function(run, warehouse):
    statement = """
        SELECT
            (SELECT count(*) FROM loan_monthly) = (SELECT count(*) FROM monthly_observations) AS panel_is_whole,
            (SELECT sum(balance) FROM defaults_by_state) = (SELECT sum(balance) FROM defaults_by_msa) AS totals_agree,
            cpr(0.01) AS speed
    """
    assert collect_sorted_rows(run("sql", warehouse, statement)) == [
        (True, True, approx(11.361513))
    ]


def test_sql_cte_can_shadow_unprepared_table(run, spark, tmp_path):
    Warehouse(spark, str(tmp_path)).create({})
    statement = "WITH defaults_by_state AS (SELECT count(*) AS loan_count FROM loans) FROM defaults_by_state"
    assert collect_sorted_rows(run("sql", tmp_path, statement)) == [(0,)]


def test_saved_model_scores_loans_without_refitting(
    run, warehouse, tmp_path, monkeypatch
):
    run("query", "cox_fit", warehouse, "--model", tmp_path / "fitted.json")
    null_model = json.loads((tmp_path / "fitted.json").read_text()) | {
        "coefficients": [0.0] * len(TERMS)
    }
    (tmp_path / "neutral.json").write_text(json.dumps(null_model))
    monkeypatch.delattr("lienbook.queries.hazards.fit_cox")
    predictions = run(
        "query", "cox_predict_risk", warehouse, "--model", tmp_path / "neutral.json"
    )
    assert set(collect_sorted_rows(predictions, "risk")) == {(1.0,)}


def test_check_reports_duplicate_key_counts(run, warehouse):
    duplicate_counts = dict(
        collect_sorted_rows(run("check", warehouse), "table_name", "repeated_keys")
    )
    assert (
        duplicate_counts["loans"],
        duplicate_counts["servicers"],
        duplicate_counts["hpi_values"],
    ) == (0, 0, 0)
    assert (
        duplicate_counts["monthly_observations"]
        > duplicate_counts["fannie_harp_mapping.post_harp_loan_sequence_number"]
        == 0
    )
    assert run("unused", warehouse).num_rows == run("rejects", warehouse).num_rows == 0


def test_report_writes_all_outputs_and_rerun_overwrites_them(run, warehouse, tmp_path):
    report_dir = tmp_path / "report"
    points = run("report", warehouse, report_dir).to_pandas()
    assert points.chart.nunique() == 6
    for chart, chart_points in points.groupby("chart"):
        assert list(read_csv(report_dir / "charts" / chart).x.astype(str)) == list(
            chart_points.x
        )
        assert read_csv(report_dir / "charts" / chart).x.is_monotonic_increasing
    assert {
        area["hc-key"]
        for area in json.loads((report_dir / "maps/states.json").read_text())
    } >= {"us-ca", "us-fl"}
    assert json.loads((report_dir / "maps/counties_ca.json").read_text())
    assert set(read_csv(report_dir / "model/coefficients").dropna().term) == set(TERMS)
    assert len(read_csv(report_dir / "model/hazard_multipliers")) == 2000

    assert run("study", write_staged(tmp_path / "nothing"), report_dir).num_rows == 0
    assert (
        json.loads((report_dir / "model/model.json").read_text())["status"]
        == TOO_FEW_EVENTS
    )
    assert read_csv(report_dir / "model/coefficients").coefficient.isna().all()
    assert read_csv(report_dir / "model/hazard_multipliers").empty
    assert (report_dir / "maps/states.json").read_text() == "[]"


def test_every_query_is_listed_with_a_description(run):
    descriptions = dict(collect_sorted_rows(run("queries")))
    assert descriptions.keys() == QUERIES.keys()
    assert all(descriptions.values())


def test_named_query_prints_results(spark, rough_book, capsys):
    main(["query", "msa_names", rough_book])
    assert "Port Area" in capsys.readouterr().out


def test_long_values_are_printed_without_truncation(warehouse, capsys):
    main(["sql", str(warehouse), "SELECT repeat('x', 999) AS long"])
    assert "x" * 999 in capsys.readouterr().out
