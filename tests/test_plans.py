"""Tests for the physical plan properties that the library relies on when running on a cluster."""

import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lienbook.agencies import FANNIE
from lienbook.plans.analysis import prepare_analysis_tables
from lienbook.plans.book import StagedBook
from lienbook.plans.load import Release, create_from_staged, populate
from lienbook.queries import default_rates, performance
from lienbook.session import configured
from lienbook.storage.scratch import (
    CHECKPOINT_SETTING,
    scratch_folder,
    materialize_to_scratch,
)


@pytest.fixture
def plan_of(spark, sample_book, capsys):
    def explain(query) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query(spark, sample_book).explain()
        return capsys.readouterr().out

    return explain


def capture_physical_plans(spark, action) -> list[str]:
    """Run `action` and return the initial (pre-AQE) physical plan of every query it executes."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).count()
    baseline_execution_id = get_executions().last().executionId()
    with configured(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        action()
    plans = []
    executions = get_executions().reverseIterator()
    while (execution := executions.next()).executionId() > baseline_execution_id:
        plans.append(
            execution.physicalPlanDescription().rpartition("== Initial Plan ==")[2]
        )
    return plans


@pytest.mark.parametrize("query", [performance.delinquency_spells])
def test_history_and_loans_are_each_shuffled_once(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall(r"Exchange", plan)) == 2


def test_loan_level_report_pushes_down_status_filter_and_prunes_columns(plan_of):
    history_scans = [
        line
        for line in plan_of(default_rates.vintage_report).splitlines()
        if "_performance" in line
    ]
    assert len(history_scans) == 2
    for scan in history_scans:
        assert re.search(r"PushedFilters: .*In\(dq_status", scan)
        assert "current_upb" not in scan


def test_study_window_filter_is_pushed_down_and_hpi_is_broadcast(plan_of):
    plan = plan_of(default_rates.loan_level_default_rates)
    assert plan.count("GreaterThanOrEqual(reporting_period,2008-12-01)") == 2
    assert not re.search(
        r"hashpartitioning\((hpi_index_id|msa|property_state)|NestedLoop|Cartesian",
        plan,
    )


def test_loss_severity_filters_loans_with_semi_join_before_shuffle(plan_of):
    semi_join_pattern = (
        r"BroadcastHashJoin[^\n]*LeftSemi(?:(?!Exchange).)*?GreaterThan\(current_upb"
    )
    assert (
        len(
            re.findall(semi_join_pattern, plan_of(performance.loss_severity), re.DOTALL)
        )
        == 2
    )


def test_load_scans_history_three_times_and_shuffles_it_once(
    spark, sample_book, tmp_path
):
    book = StagedBook(spark, sample_book, [FANNIE])
    warehouse = create_from_staged(book, str(tmp_path))
    plans = capture_physical_plans(spark, lambda: populate(warehouse, Release.of(book)))
    history_plans = [plan for plan in plans if "fannie_performance" in plan]
    assert [plan.count("fannie_performance") for plan in history_plans] == [1, 1, 1]
    [monthly_plan] = [
        plan for plan in history_plans if "/monthly_observations/" in plan
    ]
    assert re.findall(r"Exchange \w+\((\w+)", monthly_plan) == ["file", "file"]


def test_analysis_computes_lag_window_over_history_once(spark, sample_book, tmp_path):
    plans = capture_physical_plans(
        spark,
        lambda: prepare_analysis_tables(
            spark, str(tmp_path), StagedBook(spark, sample_book)
        ),
    )
    assert sum(len(re.findall(r"Window \[lag", plan)) for plan in plans) == 1


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    scratch_files = materialize_to_scratch(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(path).path.startswith(urlparse(checkpoint_dir).path)
        for path in scratch_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "numbers")
