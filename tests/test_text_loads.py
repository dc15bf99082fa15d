"""Whole downloads of both agencies, from made-up text files to the warehouse and to staged tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lienbook.agencies import AGENCIES, FANNIE
from lienbook.cli import main
from lienbook.plans.book import StagedBook
from lienbook.plans.download import load_download
from lienbook.plans.load import create_from_staged
from lienbook.plans.staging import REPEATED_LOAN, stage_download
from lienbook.session import configured
from lienbook.sources import layouts
from lienbook.storage import schemas
from tests.support import (
    format_line,
    assert_frames_equal,
    collect_sorted_rows,
    write_download,
    write_staged,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "64",
}


def make_fannie_performance_line(loan_number, month_offset, **values):
    period = f"{month_offset % 12 + 1}/1/{2000 + month_offset // 12}"
    return format_line(
        layouts.FANNIE_PERFORMANCE,
        loan_sequence_number=loan_number,
        reporting_period=period,
        **values,
    )


def make_fannie_batch(batch_dir, batch_name, loan_number, performance_lines):
    acquisition_line = format_line(
        layouts.FANNIE_ACQUISITION,
        loan_sequence_number=loan_number,
        first_payment_date="1/2000",
    )
    return {
        f"fannie/{batch_dir}/Acquisition_{batch_name}.txt": [acquisition_line],
        f"fannie/{batch_dir}/Performance_{batch_name}.txt": performance_lines,
    }


def make_freddie_performance_line(loan_number, **values):
    return format_line(
        layouts.FREDDIE_PERFORMANCE,
        loan_sequence_number=loan_number,
        reporting_period=201502,
        **values,
    )


@pytest.fixture(scope="module")
def download(tmp_path_factory):
    sale_line = make_fannie_performance_line(
        "A", 300, zero_balance_code="09", net_sale_proceeds=70, foreclosure_costs=10
    )
    files = {
        **make_fannie_batch(
            "2015Q1",
            "2015Q1",
            "A",
            [
                *[
                    make_fannie_performance_line("A", offset, current_upb=100)
                    for offset in range(300)
                ],
                sale_line,
            ],
        ),
        # The last line of this file is intentionally malformed.
        **make_fannie_batch(
            "2015Q2",
            "2015Q2",
            "B",
            [
                *[make_fannie_performance_line("B", offset) for offset in range(250)],
                "short",
            ],
        ),
        **make_fannie_batch(
            "HARP_Files",
            "HARP",
            "H",
            [make_fannie_performance_line("H", offset) for offset in range(200)],
        ),
        "fannie/HARP_Files/Loan_Mapping.txt": ["A,H"],
        "freddie/historical_data1_Q12015/historical_data1_Q12015.txt": [
            format_line(
                layouts.FREDDIE_ORIGINATION, loan_sequence_number="A", original_upb=50
            )
        ],
        "freddie/historical_data1_Q12015/historical_data1_time_Q12015.txt": [
            make_freddie_performance_line("A", dq_status="R")
        ],
        "freddie/harp_historical_data1/harp_historical_data1.txt": [
            format_line(
                layouts.FREDDIE_HARP_ORIGINATION,
                loan_sequence_number="G",
                pre_harp_loan_sequence_number="A",
            )
        ],
        "freddie/harp_historical_data1/harp_historical_data1_time.txt": [
            make_freddie_performance_line("G", current_upb=40)
        ],
    }
    return write_download(tmp_path_factory.mktemp("download"), files)


def create_empty_warehouse(spark, base_dir):
    return create_from_staged(
        StagedBook(spark, write_staged(base_dir / "staged")), f"{base_dir}/warehouse"
    )


@pytest.fixture(scope="module")
def loaded(spark, download, tmp_path_factory):
    warehouse = create_empty_warehouse(spark, tmp_path_factory.mktemp("loaded"))
    for agency in AGENCIES:
        load_download(spark, download, warehouse.folder, agency)
    return warehouse


def test_quarterly_and_harp_files_of_both_agencies_are_linked(loaded):
    assert collect_sorted_rows(
        loaded.table("loans"),
        "agency_id",
        "loan_sequence_number",
        "pre_harp_loan_sequence_number",
    ) == [
        (0, "A", None),
        (0, "H", "A"),
        (1, "A", None),
        (1, "G", "A"),
    ]
    assert collect_sorted_rows(loaded.table("fannie_harp_mapping")) == [
        ("A", "H", 0, "HARP")
    ]
    freddie_observations_df = loaded.table("monthly_observations").where(
        "agency_id = 1"
    )
    assert collect_sorted_rows(
        freddie_observations_df, "batch", "current_upb", "dq_status"
    ) == [("2015Q1", 50, 999), ("HARP", 40, None)]


def test_ids_are_unique_correct_and_independent_of_split_size(
    spark, download, loaded, tmp_path
):
    small_split_warehouse = create_empty_warehouse(spark, tmp_path)
    with configured(spark, SMALL_SPLITS_CONF):
        load_download(spark, download, small_split_warehouse.folder, FANNIE)
    for table_name in schemas.FACT_TABLES:
        assert_frames_equal(
            small_split_warehouse.table(table_name),
            loaded.table(table_name).where("agency_id = 0"),
        )
    assert (
        len(
            set(
                collect_sorted_rows(
                    loaded.table("monthly_observations"), "agency_id", "record_id"
                )
            )
        )
        == 503
    )
    assert (
        collect_sorted_rows(small_split_warehouse.rejected_lines(), "line_id")
        == collect_sorted_rows(loaded.rejected_lines(), "line_id")
        == [(251,)]
    )


def test_rerun_writes_no_new_files(spark, download, loaded):
    paths_before = set(Path(loaded.folder).rglob("*"))
    report_df = load_download(spark, download, loaded.folder, FANNIE)
    assert collect_sorted_rows(report_df, "batch", "status") == [
        ("2015Q1", "loaded"),
        ("2015Q2", "rejected"),
        ("HARP", "loaded"),
    ]
    assert set(Path(loaded.folder).rglob("*")) == paths_before


def test_losses_can_be_analysed_from_agency_text(spark, download, loaded, tmp_path):
    main(["stage", download, f"{tmp_path}/staged", "--output", f"{tmp_path}/counts"])
    fannie_counts = (
        pq.read_table(tmp_path / "counts").to_pandas().query("agency_id == 0")
    )
    assert list(
        fannie_counts[
            ["history_rows", "refused_lines", "liquidations", "net_loss"]
        ].sum()
    ) == [751, 1, 1, 40]
    staged_ids = collect_sorted_rows(
        StagedBook(spark, f"{tmp_path}/staged").history, "agency_id", "record_id"
    )
    assert set(
        collect_sorted_rows(
            loaded.table("monthly_observations"), "agency_id", "record_id"
        )
    ) < set(staged_ids)

    main(
        [
            "query",
            "loss_severity",
            f"{tmp_path}/staged",
            "--output",
            f"{tmp_path}/losses",
        ]
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "losses")) == [
        (0, 2000, 9, 1, 100, 10, 70, 0.4)
    ]
    assert_frames_equal(
        pq.read_table(tmp_path / "staged/reports/loss_severity"),
        pq.read_table(tmp_path / "losses"),
    )


def test_staging_keeps_first_row_per_loan_and_overwrites_on_rerun(
    spark, download, hot_keys, tmp_path
):
    def make_acquisition_line(loan_number, score):
        return format_line(
            layouts.FANNIE_ACQUISITION,
            loan_sequence_number=loan_number,
            credit_score=score,
        )

    performance_lines = [
        make_fannie_performance_line("A", 1, servicer_name="New"),
        make_fannie_performance_line("A", 0, servicer_name="Old"),
    ]
    files = {
        "fannie/2016Q1/Acquisition_2016Q1.txt": [
            "too short",
            *[make_acquisition_line("A", score) for score in range(850, 300, -1)],
        ],
        "fannie/2016Q2/Performance_2016Q2.txt": [
            *performance_lines,
            make_fannie_performance_line("Z", 0),
        ],
        "fannie/HARP_Files/Acquisition_HARP.txt": [
            make_acquisition_line("A", 1),
            make_acquisition_line("B", 2),
        ],
        "fannie/HARP_Files/Loan_Mapping.txt": ["A,B", "A,B", "A,"],
    }
    stage_download(spark, download, f"{tmp_path}/staged")
    with configured(spark, SMALL_SPLITS_CONF):
        summary_df = stage_download(
            spark, write_download(tmp_path / "later", files), f"{tmp_path}/staged"
        )
    assert collect_sorted_rows(summary_df) == [
        (0, "2016Q1", 1, 0, 0, 0, 0, 0, 0, 0, 1),
        (0, "2016Q2", 0, 3, 1, 1, 1, 0, 0, 0, 0),
        (0, "HARP", 1, 0, 0, 0, 0, 0, 0, 2, 1),
    ]
    deduplicated_loans = pq.read_table(tmp_path / "staged/fannie_acquisitions.parquet")
    assert collect_sorted_rows(
        deduplicated_loans, "loan_sequence_number", "credit_score"
    ) == [("A", 850), ("B", 2)]
    dropped_rows = collect_sorted_rows(
        pq.read_table(tmp_path / "staged/dropped/fannie_acquisitions"),
        "batch",
        "line_id",
        "reason",
    )
    assert dropped_rows == [
        *[("2016Q1", line_id, REPEATED_LOAN) for line_id in range(3, 552)],
        ("HARP", 1, REPEATED_LOAN),
    ]
