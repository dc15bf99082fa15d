"""Tests for the balance roll-forward and refinance link audit, using synthetic loans and hand-computed results."""

import datetime

from lienbook.queries.performance import balance_rollforward
from lienbook.queries.warehouse import harp_link_audit
from tests.support import history, month, collect_sorted_rows, write_staged


def loan(number, **values):
    return {"loan_sequence_number": number, **values}


def link(pre_harp_number, post_harp_number):
    return {
        "pre_harp_loan_sequence_number": pre_harp_number,
        "post_harp_loan_sequence_number": post_harp_number,
    }


def test_rollforward_reconciles_all_balance_changes(spark, tmp_path):
    original_upbs = {"A": 100, "B": None, "C": 50, "D": 7}
    staged_dir = write_staged(
        tmp_path,
        fannie_acquisitions=[
            loan(number, original_upb=upb) for number, upb in original_upbs.items()
        ]
        * 2,
        fannie_performance=[
            *history("A", "2009-01", current_upb=[None, 90]),
            *history(
                "A", "2009-04", current_upb=[1, 500], zero_balance_code=["01", "09"]
            ),
            # B's termination is superseded by this report, which arrived first but is dated later in the same month.
            loan("B", reporting_period=datetime.date(2009, 2, 15), current_upb=25),
            *history(
                "B", "2009-01", current_upb=[30, 0], zero_balance_code=[" ", "03"]
            ),
            *history("C", "2009-02", current_upb=[45], zero_balance_code=["09"]),
            *history("D", "2009-04", current_upb=[None], zero_balance_code=["06"]),
            *history("orphan", "2009-03", current_upb=[1000]),
        ],
        freddie_originations=[loan("A", original_upb=10)],
        freddie_performance=history("A", "2009-01", current_upb=[8, None]),
    )
    assert collect_sorted_rows(balance_rollforward(spark, staged_dir)) == [
        (0, month("2009-01"), 0, 100, 30, 0, 0, 0, 0, 130),
        (0, month("2009-02"), 130, 50, 0, 15, 0, 50, 0, 115),
        (0, month("2009-04"), 115, 7, 0, 0, 90, 0, 7, 25),
        (1, month("2009-01"), 0, 10, 0, 2, 0, 0, 0, 8),
        (1, month("2009-02"), 8, 0, 0, 0, 0, 0, 0, 8),
    ]


def test_audit_reports_all_violations_for_each_link(spark, tmp_path):
    staged_dir = write_staged(
        tmp_path,
        fannie_acquisitions=[
            *map(loan, "abcd"),
            *[loan(number, batch="HARP") for number in "AABUU"],
        ],
        fannie_harp_mapping=[
            link(*pair) for pair in ("aA", "aA", "bB", "xB", "cd", "dZ")
        ],
        freddie_originations=[
            loan("U", batch="HARP", pre_harp_loan_sequence_number="a")
        ]
        * 2,
    )
    assert collect_sorted_rows(harp_link_audit(spark, staged_dir)) == [
        (0, None, "U", "unlinked"),
        (0, "b", "B", "repeated_new"),
        (0, "c", "d", "outside_harp"),
        (0, "d", "Z", "unknown_new"),
        (0, "x", "B", "repeated_new"),
        (0, "x", "B", "unknown_old"),
        (1, "a", "U", "unknown_old"),
    ]


def test_audit_reports_all_links_to_placeholder_loan_number(spark, hot_keys, tmp_path):
    sequence_numbers = [f"{index:04}" for index in range(1000)]
    refinances = [
        loan(number, batch="HARP", pre_harp_loan_sequence_number="none")
        for number in sequence_numbers
    ]
    audit_df = harp_link_audit(
        spark, write_staged(tmp_path, freddie_originations=refinances)
    )
    assert collect_sorted_rows(audit_df) == [
        (1, "none", number, violation)
        for number in sequence_numbers
        for violation in ("repeated_old", "unknown_old")
    ]
