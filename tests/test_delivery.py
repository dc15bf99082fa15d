"""Tests for reading downloaded files. All lines are synthetic, and the invalid ones are corrupted on purpose."""

import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from lienbook.agencies import FANNIE, FREDDIE
from lienbook.queries import plain_sql
from lienbook.session import configured, create_small_dataframe
from lienbook.sources import delivery, layouts
from lienbook.sources.staged import read_staged
from lienbook.storage.scratch import materialize_to_scratch
from tests.support import (
    format_line,
    assert_frames_equal,
    collect_sorted_rows,
    run_duckdb,
    write_download,
    write_staged,
)

MONTHLY_FILE = "fannie/2015Q1/Performance_2015Q1.txt"


def report(**overrides):
    return format_line(
        layouts.FANNIE_PERFORMANCE,
        **{"loan_sequence_number": "A", "reporting_period": "1/1/2015"} | overrides,
    )


def test_batches_are_paired_and_ordered_by_folder(spark, tmp_path):
    paths = [
        "freddie/harp_historical_data1/harp_historical_data1.txt",
        "freddie/historical_data1_Q22015/historical_data1_Q22015.txt",
        "freddie/historical_data1_Q22015/historical_data1_time_Q22015.txt",
        "freddie/historical_data1_Q12016/historical_data1_Q12016.txt",
        "freddie/historical_data1_Q12016/historical_data1_time_Q22016.txt",
        "freddie/old/historical_data1_Q12015.txt",
        "fannie/HARP_Files/Acquisition_HARP.txt",
        "fannie/HARP_Files/Performance_HARP.txt",
    ]
    download_dir = write_download(tmp_path, dict.fromkeys(paths, ()))
    actual = [
        (batch.name, batch.complete)
        for batch in delivery.find_batches(spark, download_dir, FREDDIE)
    ]
    assert actual == [("2016Q1", False), ("2015Q2", True), ("HARP", False)]
    assert [
        batch.complete for batch in delivery.find_batches(spark, download_dir, FANNIE)
    ] == [False]
    assert delivery.find_batches(spark, f"{download_dir}/nothing", FANNIE) == []


def test_invalid_lines_report_first_reason_and_leftmost_field(spark):
    expected_errors = {
        "": ("field_count", None),
        report(loan_age="x") + "|": ("field_count", None),
        report(loan_sequence_number=None, loan_age=" ", rmm="x"): (
            "bad_value",
            "loan_age",
        ),
        report(reporting_period="2/29/2015"): ("bad_value", "reporting_period"),
        report(current_upb="999999999999.995"): ("bad_value", "current_upb"),
        report(loan_sequence_number=None, reporting_period=None): (
            "missing_key",
            "loan_sequence_number",
        ),
    }
    valid_edge_cases = [
        report(
            reporting_period="2/29/2016",
            loan_age=" 3 ",
            current_upb="0.005",
            dq_status="?",
        )
    ]
    rows = [
        (index, MONTHLY_FILE, line)
        for index, line in enumerate([*expected_errors, *valid_edge_cases])
    ]
    lines_df = create_small_dataframe(
        spark, rows, "line_id bigint, file_path string, line_text string"
    )
    assert {
        row.line_text: (row.reason, row.field_name)
        for row in delivery.find_invalid_lines(lines_df).collect()
    } == expected_errors


def test_validation_of_randomly_corrupted_lines_matches_plain_sql(
    spark, sample_book, tmp_path
):
    rng = random.Random(5)
    lines = pq.read_table(f"{sample_book}/delivery_lines.parquet").to_pylist()
    for line in lines:
        text = line["line_text"]
        offset = rng.randint(0, len(line["line_text"]))
        replacement = rng.choice(
            ["", " ", "-", ".", "/", "|", ",", "0", "3", "9", "9999999", "e", "é"]
        )
        line["line_text"] = (
            text[:offset] + replacement + text[offset + rng.choice([0, 1, 1, 12]) :]
        )
    staged_dir = write_staged(tmp_path, delivery_lines=lines)

    expected = run_duckdb(staged_dir, plain_sql.statement("quarantine_bad_lines"))
    assert set(expected["reason"].to_pylist()) == {
        "field_count",
        "bad_value",
        "missing_key",
    }
    assert_frames_equal(
        delivery.find_invalid_lines(read_staged(spark, staged_dir, "delivery_lines")),
        expected,
    )


def test_text_is_preserved_and_rejected_lines_are_counted(spark, tmp_path, caplog):
    name = ' "É\\N", Inc '
    lines = [
        report(
            servicer_name=name, current_upb=" 10.005", servicing_activity_indicator="N"
        )
        + "\r",
        "short",
    ]
    download_dir = write_download(tmp_path / "with space", {MONTHLY_FILE: lines})
    df = delivery.read_files(spark, download_dir, FANNIE, delivery.MONTHLY)
    columns = [
        "reporting_period",
        "servicer_name",
        "current_upb",
        "servicing_activity_indicator",
        "batch",
    ]
    assert collect_sorted_rows(df, *columns) == [
        (date(2015, 1, 1), name, Decimal("10.01"), "N", "2015Q1")
    ]
    assert "refused 1 lines" in caplog.text
    assert delivery.read_files(spark, download_dir, FREDDIE, delivery.LOANS).isEmpty()


def test_line_numbers_are_correct_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {index}" for index in range(3000)]
    parts_dir = "fannie/2015Q2/Performance_2015Q2.txt"
    files = {
        MONTHLY_FILE: lines,
        f"{parts_dir}/part-9": lines[:2000],
        f"{parts_dir}/part-10": lines[2000:],
    }
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = materialize_to_scratch(
            delivery.read_lines(
                spark, write_download(tmp_path, files), [MONTHLY_FILE, parts_dir]
            ),
            "lines",
        )
    actual = collect_sorted_rows(delivery.number_lines(lines_df))
    for source_path in (MONTHLY_FILE, parts_dir):
        assert [
            (number, text) for number, path, text in actual if path == source_path
        ] == list(enumerate(lines, start=1))
