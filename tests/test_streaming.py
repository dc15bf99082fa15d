"""Streaming results match batch results despite out-of-order rows, old file timestamps and job failures."""

import os
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lienbook.agencies import FANNIE
from lienbook.plans.book import LoanDetailLevel, StagedBook
from lienbook.sources import layouts
from lienbook.sources.staged import STAGED_TABLES
from lienbook.streaming.ingest import DeliveryIngest, line_stream
from lienbook.streaming.job import read_history_stream
from lienbook.streaming.loans import LoanOutcomes, VintageDefaults
from tests.support import (
    make_arrow_table,
    format_line,
    history,
    collect_sorted_rows,
    write_download,
)

OLD_FILE_TIMES = (10**9, 10**9)


def crash_before_checkpoint_commit(job, stream):
    """Fail after writing a micro-batch but before Spark commits the checkpoint, so that a restart replays it."""
    original_process = job.process

    def process_then_fail(batch_df, increment):
        original_process(batch_df, increment)
        raise OSError("executor lost")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="executor lost"):
        job.catch_up(stream)


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    (tmp_path / FANNIE.history_table).mkdir()
    for record_id, row in enumerate(history("A", "2009-01", dq_status="012")):
        table = make_arrow_table(
            STAGED_TABLES[FANNIE.history_table], [row | {"record_id": record_id}]
        )
        pq.write_table(table, tmp_path / FANNIE.history_table / f"{record_id}.parquet")
    job = LoanOutcomes(spark, f"{tmp_path}/job")
    job.catch_up(
        read_history_stream(spark, str(tmp_path), [FANNIE], micro_batch_bytes=1)
    )
    assert job.table.increments() == [0, 1, 2]
    assert collect_sorted_rows(job.read(), "history_rows", "first_serious_dq_date") == [
        (3, date(2009, 3, 1))
    ]


def test_vintages_are_listed_before_any_history_arrives(spark, rough_book, tmp_path):
    job = VintageDefaults(
        spark,
        str(tmp_path),
        StagedBook(spark, rough_book).loans((2005, 2006), LoanDetailLevel.TERMS),
    )
    assert collect_sorted_rows(
        job.read(), "vintage", "defaulted_loans", "default_rate"
    ) == [(2005, 0, 0), (2006, 0, 0)]


def test_landing_files_are_ingested_or_quarantined_exactly_once(spark, tmp_path):
    record = {"loan_sequence_number": "A", "current_upb": 10}
    fannie_line = format_line(
        layouts.FANNIE_PERFORMANCE, reporting_period="1/1/2015", **record
    )
    freddie_line = format_line(
        layouts.FREDDIE_PERFORMANCE, reporting_period=201502, **record
    )
    # The short lines are intentionally malformed.
    initial_files = {
        "fannie/2015Q1/Performance_2015Q1.txt": [fannie_line, "short", fannie_line]
    }
    late_files = {
        "freddie/harp_historical_data1/harp_historical_data1_time.txt": [freddie_line],
        "fannie/2015Q2/Performance_2015Q2.txt": ["short"],
        "fannie/2015Q2/Acquisition_2015Q2.txt": ["not a monthly file"],
        "fannie/2015Q3/Performance_2015Q1.txt": [fannie_line],
    }
    download_dir = write_download(tmp_path / "download", initial_files)
    output_dir = f"{tmp_path}/job"
    crash_before_checkpoint_commit(
        DeliveryIngest(spark, output_dir), line_stream(spark, download_dir)
    )

    write_download(tmp_path / "download", late_files)
    for path in late_files:
        os.utime(f"{download_dir}/{path}", OLD_FILE_TIMES)
    job = DeliveryIngest(spark, output_dir)
    job.catch_up(line_stream(spark, download_dir, micro_batch_bytes=1))
    assert job.quarantine.increments() == [0, 1, 2, 3]
    assert collect_sorted_rows(job.summary()) == [
        (0, "2015Q1", 2, 1, 20, date(2015, 1, 1), date(2015, 1, 1)),
        (0, "2015Q2", 0, 1, 0, None, None),
        (1, "HARP", 1, 0, 10, date(2015, 2, 1), date(2015, 2, 1)),
    ]
    assert job.rows[FANNIE].read().columns[:31] == list(layouts.FANNIE_PERFORMANCE)
