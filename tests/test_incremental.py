"""Tests for upserts and the corrections merge built on them."""

import re

import pytest

from lienbook.operators.increments import read_stored_rows_in_window
from lienbook.plans.corrections import (
    CORRECTED_HISTORY,
    open_corrected_history,
    merge_corrections,
)
from lienbook.session import configured, create_small_dataframe
from lienbook.sources.layouts import to_ddl
from lienbook.storage import files
from lienbook.storage.incremental import IncrementalTable
from tests.support import month, collect_sorted_rows

FIELDS = {"key": "string", "value": "int"}


def test_upsert_keeps_latest_value_per_key_before_and_after_snapshots(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), FIELDS, key=["key"], snapshot_every=3
    )
    expected = {}
    assert table.read().isEmpty()
    for increment, rows in enumerate(
        [{"a": 1, "b": 1}, {}, {"a": None}, {"c": 3, "a": 3}, {"b": 4}]
    ):
        table.upsert(
            create_small_dataframe(spark, rows.items(), to_ddl(FIELDS)), increment
        )
        expected |= rows
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read_increment(increment)) == sorted(
            rows.items()
        )
    assert not any("increment=0" in path for path in table.read().inputFiles())


def test_merge_corrections_is_order_independent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_increment(*reports):
        rows = [
            (0, "A", month(period), record_id, None, status, None, "2006Q1")
            for record_id, period, status in reports
        ]
        return create_small_dataframe(spark, rows, to_ddl(CORRECTED_HISTORY))

    def fail_write(*_):
        raise OSError("connection lost")

    first_df = make_increment(
        (1, "2009-01", "0"), (2, "2009-02", "1"), (3, "2009-02", "2")
    )
    second_df = make_increment((4, "2009-02", None), (5, "2009-03", "3"))
    for name, increments in {
        "in order": [first_df, second_df, second_df],
        "reversed": [second_df, first_df],
    }.items():
        table = open_corrected_history(spark, f"{tmp_path}/{name}")
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="connection lost"
        ):
            patch.setattr(files, "write_text", fail_write)
            merge_corrections(table, first_df)
        assert table.read().isEmpty()
        for increment_df in increments:
            merge_corrections(table, increment_df)
        assert collect_sorted_rows(table.read(), "record_id", "dq_status") == [
            (1, "0"),
            (4, None),
            (5, "3"),
        ]


@pytest.fixture
def reports(spark):
    return spark.range(100 * 24).selectExpr(
        "string(id DIV 24) AS loan_sequence_number",
        "0 AS agency_id",
        "add_months('2009-01-01', pmod(id, 24)) AS date",
    )


def test_late_arriving_row_reads_only_adjacent_months_of_same_loan(
    spark, reports, tmp_path, monkeypatch
):
    table = IncrementalTable(spark, str(tmp_path), dict(reports.dtypes), date="date")
    table.append(reports, 0)
    incoming_df = reports.where(
        "date = '2010-12-01' OR (loan_sequence_number = '7' AND date = '2009-06-01')"
    )
    window_filter = "date >= '2010-11-01' OR (loan_sequence_number = '7' AND date BETWEEN '2009-05-01' AND '2009-07-01')"
    assert collect_sorted_rows(
        read_stored_rows_in_window(table, incoming_df, reach=1)
    ) == collect_sorted_rows(reports.where(window_filter))
    assert read_stored_rows_in_window(table, incoming_df.where("false")).isEmpty()
    monkeypatch.setattr("lienbook.operators.increments.BLOOM_KEYS", 10)
    assert collect_sorted_rows(
        read_stored_rows_in_window(table, incoming_df, reach=1)
    ) == collect_sorted_rows(reports.where(window_filter))


def test_stored_rows_are_pruned_and_filtered_before_any_shuffle(
    spark, reports, tmp_path, capsys
):
    table = IncrementalTable(
        spark, str(tmp_path), dict(reports.dtypes), key=reports.columns, date="date"
    )
    table.append(reports, 0)
    table.upsert(reports, 1)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        window_df = read_stored_rows_in_window(
            table, reports.where("loan_sequence_number = '7' AND date = '2009-06-01'")
        )
        window_df.explain()
    plan = capsys.readouterr().out
    assert {re.search(r"year=(\d+)", path)[1] for path in window_df.inputFiles()} == {
        "2009"
    }
    assert (
        plan.count(
            "GreaterThanOrEqual(date,2009-06-01), LessThanOrEqual(date,2009-06-30)"
        )
        == 2
    )
    plan_nodes = re.findall(
        r"Exchange hashpartitioning\(loan|BroadcastHashJoin.*LeftSemi|FileScan", plan
    )
    assert [node.split()[0] for node in plan_nodes] == [
        "Exchange",
        "BroadcastHashJoin",
        "FileScan",
    ] * 2


def test_only_frequently_updated_year_partitions_are_compacted(
    spark, reports, tmp_path
):
    table = IncrementalTable(
        spark,
        str(tmp_path),
        dict(reports.dtypes),
        reports.columns,
        "date",
        snapshot_every=2,
    )
    table.append(reports, 0)
    table.upsert(reports.where("month(date) = 1"), 1)
    table.upsert(reports.where("date = '2009-02-01'"), 2)
    assert files.find(spark, str(tmp_path), "*/kind=snapshot/year=*") == [
        "increment=2/kind=snapshot/year=2009"
    ]
    assert len(table.read([month("2009-02")]).inputFiles()) == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(reports)
