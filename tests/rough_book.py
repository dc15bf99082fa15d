"""A small synthetic loan dataset with the data quality issues found in real deliveries.

Besides nulls and unparseable text, it includes a skewed loan that accounts for a third of each agency's performance
records, performance records assigned to the wrong batch, loan numbers that collide across agencies and multiple
refinances that reference the same pre-HARP loan.
"""

import random
from pathlib import Path

from lienbook.sources import layouts
from tests.support import format_line, month, add_months, write_staged

LOANS_PER_AGENCY = 260
LENDERS = [
    "ACME BANK, N.A.",
    "acme bank, n.a.",
    "ACME BANK, N.A. ",
    'THE "BEST" LENDER',
    "CRÉDIT",
    "A\\B",
    None,
]
STATES = ["CA", "FL", "TX", "PR", "ca", None]
METROS = [101, 102, 100, 200, 300, 400, 999, 0, None]


def write_dirty_book(output_dir: Path, seed: int = 7) -> str:
    dice = random.Random(seed)
    fannie_loans, fannie_history = _generate_agency_data(
        dice, _make_fannie_loan, _make_fannie_report
    )
    freddie_loans, freddie_history = _generate_agency_data(
        dice, _make_freddie_loan, _make_freddie_report
    )
    predecessors = {dice.randrange(270): pre_harp for pre_harp in range(60, 270)}
    harp_mapping = [
        {
            "pre_harp_loan_sequence_number": _format_loan_number(pre_harp),
            "post_harp_loan_sequence_number": _format_loan_number(post_harp),
        }
        for post_harp, pre_harp in predecessors.items()
    ]
    return write_staged(
        output_dir,
        fannie_acquisitions=fannie_loans,
        fannie_performance=fannie_history,
        fannie_harp_mapping=harp_mapping,
        freddie_originations=freddie_loans,
        freddie_performance=freddie_history,
        mortgage_rates=_rates(dice),
        msa_counties=_make_counties(),
        delivery_lines=_make_dirty_delivery(),
        **_make_feeds(dice),
    )


def _format_loan_number(index: int) -> str:
    return f"{index:012d}"


def _inject_dirty_value(dice: random.Random, clean_value, *odd):
    """Return the clean value or, with 6% probability, null or one of the dirty values in `odd`."""
    return dice.choice([None, *odd]) if dice.random() < 0.06 else clean_value


def _generate_agency_data(dice, make_loan, make_report):
    loans, history = [], []
    for index in range(LOANS_PER_AGENCY + 3):
        year = (
            dice.choice([2002, 2004, 2005, 2005, 2006, 2006, 2007, 2007, 2011])
            if index
            else 2006
        )
        first_payment = add_months(month(f"{year}-01"), dice.randrange(12))
        batch = dice.choice([f"{year}Q1", f"{year}Q3", "HARP"])
        loan_key = {"loan_sequence_number": _format_loan_number(index), "batch": batch}
        if index < LOANS_PER_AGENCY:
            loans += [make_loan(dice, first_payment) | loan_key] * dice.choice(
                [1, 1, 1, 1, 3]
            )
        months_delinquent = 0
        for age in range(dice.choice([0, 1, 40, 60, 75, 90]) if index else 60):
            months_delinquent = (
                dice.choice([0, months_delinquent + 1, months_delinquent + 1, 7])
                if months_delinquent
                else int(dice.random() < 0.03)
            )
            num_records = dice.choices([0, 1, 2], [3, 94, 3])[0]
            report_key = loan_key | (
                {"batch": "2006Q3"} if dice.random() < 0.03 else {}
            )
            period = add_months(first_payment, age - 1)
            history += [
                make_report(dice, period, age, months_delinquent) | report_key
                for _ in range(num_records)
            ]
    hot_key_rows = [
        row for row in history if row["loan_sequence_number"] == _format_loan_number(0)
    ]
    for _ in range(len(history) // 2):
        row = dice.choice(hot_key_rows[40:42] if dice.random() < 0.7 else hot_key_rows)
        duplicate_report = make_report(
            dice, row["reporting_period"], 40, dice.choice([0, 0, 1]), odd=False
        )
        history.append(
            duplicate_report
            | {column: row[column] for column in ("loan_sequence_number", "batch")}
        )
    for index in range(0, len(history), 9):
        history.append(history.pop(index))
    return loans, history


def _make_common_loan(dice):
    return {
        "seller_name": dice.choice(LENDERS),
        "original_interest_rate": _inject_dirty_value(dice, dice.randrange(36, 60) / 8),
        "original_upb": _inject_dirty_value(dice, dice.randrange(80, 400) * 1000, 0),
        "original_loan_term": _inject_dirty_value(
            dice, dice.choice([180, 181, 360, 360])
        ),
        "property_state": dice.choice(STATES),
        "channel": _inject_dirty_value(dice, dice.choice("RRBCT"), "r", " "),
    }


def _make_fannie_loan(dice, first_payment):
    first_payment_text = f"{first_payment.month}/{first_payment.year}"
    return _make_common_loan(dice) | {
        "first_payment_date": _inject_dirty_value(
            dice, first_payment_text, "13/2006", " 1/2006", "1/06"
        ),
        "original_ltv": _inject_dirty_value(dice, dice.randrange(10, 21) * 5),
        "original_cltv": dice.choice([None, 80, 100]),
        "dti": _inject_dirty_value(dice, dice.randrange(30, 110) / 2, -0.5),
        "mip": dice.choice([None, 12.5, 25.499]),
        "credit_score": _inject_dirty_value(dice, dice.randrange(550, 820), -1),
        "loan_purpose": _inject_dirty_value(dice, dice.choice("PPCR"), "U", "N", "p"),
        "occupancy_status": dice.choice(["P", "S", "I", "O", " "]),
        "number_of_units": dice.choice(["1", " 2 ", "+3", "4.0", "1234567890", "٣"]),
        "zip_code": dice.choice(["021", " 9", "9 ", "N/A", "-", " ", None]),
    }


def _make_freddie_loan(dice, first_payment):
    return _make_common_loan(dice) | {
        "first_payment_date": _inject_dirty_value(
            dice, first_payment.year * 100 + first_payment.month, 200600, 20061, -200601
        ),
        "maturity_date": dice.choice([203601, 203613, 2036011]),
        "msa": dice.choice(METROS),
        "oltv": _inject_dirty_value(dice, dice.randrange(10, 21) * 5),
        "ocltv": dice.choice([None, 80, 100]),
        "dti": _inject_dirty_value(dice, f"{dice.randrange(15, 55):3d}", "   ", "1e1"),
        "mip": dice.choice(["000", " 25", "  ", None]),
        "credit_score": _inject_dirty_value(
            dice, str(dice.randrange(550, 820)), "   ", "7 0"
        ),
        "loan_purpose": _inject_dirty_value(dice, dice.choice("PPCN"), "U", "R", " "),
        "servicer_name": dice.choice(LENDERS),
        "postal_code": dice.choice(["02100", "     ", None]),
        "pre_harp_loan_sequence_number": dice.choice(
            [None, _format_loan_number(1), _format_loan_number(dice.randrange(300))]
        ),
    }


def _make_common_report(dice, period, age, behind, dirty_statuses):
    return {
        "reporting_period": period,
        "loan_age": _inject_dirty_value(dice, age, -1),
        "rmm": (360 - age, 180 - age, 30, 1, 0, None, 2**31 - 1)[age % 7],
        "current_interest_rate": (6.5, 4.125, 0.001, 0, 18, None, 7, 5)[age % 8],
        "current_upb": _inject_dirty_value(
            dice, round(dice.uniform(60_000, 300_000), 2), 0
        ),
        "dq_status": (
            dice.choice([None, *dirty_statuses])
            if dice.random() < 0.01
            else str(behind)
        ),
        "zero_balance_code": (
            dice.choice(["01", "01", "03", "09", " 2", "15", "06", "  ", "ZZ"])
            if dice.random() < 0.03
            else None
        ),
        "modification_flag": (
            dice.choice(["Y", "y", None]) if dice.random() < 0.05 else "N"
        ),
        "miscellaneous_expenses": dice.choice([None, 120.5, -80]),
    }


def _make_fannie_report(dice, period, age, behind, odd=True):
    return _make_common_report(
        dice, period, age, behind, ["X", " 2", "02", "R", "-1"] * odd
    ) | {
        "servicer_name": dice.choice(LENDERS) if dice.random() < 0.2 else None,
        "msa": dice.choice(METROS),
        "zero_balance_date": _inject_dirty_value(
            dice, f"{period.month:02d}/{period.year}", "00/2010", " "
        ),
        "net_sale_proceeds": _inject_dirty_value(dice, 90_000.25),
        "foreclosure_costs": dice.choice([None, 4000]),
        "credit_enhancement_proceeds": dice.choice([None, 15_000]),
    }


def _make_freddie_report(dice, period, age, behind, odd=True):
    return _make_common_report(
        dice, period, age, behind, ["XX", "R", "  ", "00", " 1"] * odd
    ) | {
        "zero_balance_effective_date": _inject_dirty_value(
            dice, period.year * 100 + period.month, 201013
        ),
        "ddlpi": dice.choice([None, 200905, 9]),
        "net_sales_proceeds": dice.choice(
            ["90000", " 100.005 ", "-0.005", "C", "U", "1,000", "9" * 13, ".5", None]
        ),
        "expenses": dice.choice([None, -7000.75]),
        "mi_recoveries": dice.choice([None, 12_000]),
    }


def _make_feeds(dice):
    def generate_hpi_rows(
        first_year, last_year, index_column, odd, as_text=False, **series_fields
    ):
        for year in range(first_year, last_year + 1):
            for quarter in (1, 2, 3, 4, 5):
                for _ in range(dice.choices([0, 1, 2], [10, 80, 10])[0]):
                    index_value = round(dice.uniform(90, 210), 2)
                    reported_value = _inject_dirty_value(
                        dice, str(index_value) if as_text else index_value, *odd
                    )
                    yield series_fields | {
                        "yr": year,
                        "qtr": quarter,
                        index_column: reported_value,
                    }

    dirty_numbers = [0.0, -1.0, float("inf"), float("nan")]
    dirty_strings = ["-", "1e2", " 150.5 ", "0", "NaN"]
    national_column = "index_po_not_seasonally_adjusted"
    return {
        "hpi_national": [
            row
            for name in ("USA", "usa")
            for row in generate_hpi_rows(
                2000, 2016, national_column, dirty_numbers, division=name
            )
        ],
        "hpi_state": [
            {"state": "AK", "yr": 2005, "qtr": 1},
            *[
                row
                for state in ("TX", "CA", "FL")
                for row in generate_hpi_rows(
                    2003, 2014, "index_nsa", dirty_numbers, state=state
                )
            ],
        ],
        "hpi_metro_purchase": [
            *generate_hpi_rows(
                2001,
                2005,
                "index_nsa",
                dirty_numbers,
                cbsa=101,
                metro_name='Old "Port", CA',
            ),
            *generate_hpi_rows(
                2005,
                2015,
                "index_nsa",
                dirty_numbers,
                cbsa=101,
                metro_name="New Port, CA",
            ),
            {"cbsa": 400, "metro_name": "No Level, TX", "yr": 2005, "qtr": 1},
        ],
        "hpi_metro_all": [
            *generate_hpi_rows(
                1999,
                2016,
                "index_nsa",
                dirty_strings,
                True,
                cbsa=101,
                metro_name="Unused, CA",
            ),
            *generate_hpi_rows(
                1999,
                2016,
                "index_nsa",
                dirty_strings,
                True,
                cbsa=400,
                metro_name="Unused, TX",
            ),
            *generate_hpi_rows(
                2006,
                2016,
                "index_nsa",
                dirty_strings,
                True,
                cbsa=102,
                metro_name=" Late | Start, CA ",
            ),
            *generate_hpi_rows(
                2000, 2009, "index_nsa", dirty_strings, True, cbsa=200, metro_name="FL"
            ),
            {
                "cbsa": 300,
                "metro_name": "Lone, FL",
                "yr": 2004,
                "qtr": 4,
                "index_nsa": "100",
            },
        ],
    }


def _rates(dice):
    return [
        {
            "rate_month": add_months(month("2001-01"), month_offset),
            "zero_point_rate_30_year": _inject_dirty_value(
                dice, dice.randrange(40, 70) / 10
            ),
            "zero_point_rate_15_year": _inject_dirty_value(
                dice, dice.randrange(350, 650) / 100
            ),
        }
        for month_offset in range(200)
        if month_offset != 63
    ]


def _make_counties():
    columns = "cbsa_code msad_code cbsa_name msad_name county county_fips state_abbreviation".split()
    rows = [
        (100, 101, "Port Area", "Port", "O'Hara", 7, "CA"),
        (100, 101, "Port Area", "Port", "O'Hara", 7, "CA"),
        (100, 102, "Port Area", None, "Añejo", 1234, "CA"),
        (100, 102, "Renamed Area", 'The "Hills"', None, 9, "CA"),
        (200, None, None, None, "Añejo", 11, "CA"),
        (200, None, "Keys\\Bay", None, "Shore", 13, "TX"),
        (200, None, "Keys\\Bay", None, "Shore", 13, "TX"),
        (300, None, " Lone, FL ", "Stray", "Palm", 15, None),
        (500, None, "No Loans", None, "Empty", 17, "FL"),
    ]
    return [dict(zip(columns, row, strict=True)) | {"state_fips": 6} for row in rows]


def _make_dirty_delivery():
    """Build delivery lines with deliberately malformed records and loan numbers that collide across batches."""

    def fannie_loan_line(loan_number, **values):
        defaults = {
            "first_payment_date": "03/2006",
            "original_upb": 1000,
            "original_interest_rate": 6,
        }
        return format_line(
            layouts.FANNIE_ACQUISITION,
            loan_sequence_number=loan_number,
            **defaults | values,
        )

    def fannie_report_line(loan_number, period, **values):
        return format_line(
            layouts.FANNIE_PERFORMANCE,
            loan_sequence_number=loan_number,
            reporting_period=period,
            **values,
        )

    def freddie_loan_line(loan_number, fields=layouts.FREDDIE_ORIGINATION, **values):
        return format_line(
            fields,
            loan_sequence_number=loan_number,
            first_payment_date=200603,
            original_upb=" 10.005",
            **values,
        )

    def freddie_report_line(loan_number, period, **values):
        return format_line(
            layouts.FREDDIE_PERFORMANCE,
            loan_sequence_number=loan_number,
            reporting_period=period,
            **values,
        )

    def build_fannie_files(batch, loan_lines, report_lines):
        batch_dir = "HARP_Files" if batch == "HARP" else batch
        return {
            f"fannie/{batch_dir}/Acquisition_{batch}.txt": loan_lines,
            f"fannie/{batch_dir}/Performance_{batch}.txt": report_lines,
        }

    def build_freddie_files(quarter, loan_lines, report_lines):
        path_prefix = f"freddie/historical_data1_{quarter}/historical_data1"
        return {
            f"{path_prefix}_{quarter}.txt": loan_lines,
            f"{path_prefix}_time_{quarter}.txt": report_lines,
        }

    invalid_numbers = ["+1", "1e3", "1,000", ".5", "5.", " ", "9999.9995", "１"]
    invalid_dates = [
        "2/30/2015",
        "2015-01-01",
        " 1/1/2015",
        "1/1/0999",
        "001/1/2015",
        None,
    ]
    files = {
        **build_fannie_files(
            "2015Q1",
            [
                fannie_loan_line("A"),
                fannie_loan_line("A"),
                fannie_loan_line("B", seller_name='"É\\n\r É'),
            ],
            [
                fannie_report_line("A", "2/1/2015", dq_status=2, current_upb="-0.005"),
                fannie_report_line("A", "01/01/2015", zero_balance_code=" "),
                fannie_report_line("C", "2/29/2016", dq_status=3),
            ],
        ),
        **build_fannie_files(
            "2015Q2",
            [fannie_loan_line("B"), fannie_loan_line("C")],
            [fannie_report_line("C", "1/1/2015")],
        ),
        **build_fannie_files(
            "2015Q3", [fannie_loan_line("C")], [fannie_report_line("C", "1/1/2015")]
        ),
        **build_fannie_files(
            "2015Q4",
            [fannie_loan_line("D"), fannie_loan_line("D", dti=3)],
            [fannie_report_line("D", "1/1/2015")],
        ),
        **build_fannie_files(
            "2016Q1",
            [
                *[fannie_loan_line("E", dti=text) for text in invalid_numbers],
                fannie_loan_line(None),
                "",
                fannie_loan_line("E") + "|",
            ],
            [
                *[fannie_report_line("E", text) for text in invalid_dates],
                fannie_report_line(None, None, msa="1234567890"),
            ],
        ),
        **build_fannie_files(
            "HARP",
            [fannie_loan_line("H"), fannie_loan_line("D")],
            [fannie_report_line("H", "1/1/2015")],
        ),
        "fannie/HARP_Files/Loan_Mapping.txt": ["A,H", "A,H", "Z,C"],
        "fannie/2016Q2/Acquisition_2016Q2.txt": [fannie_loan_line("F")],
        "fannie/2016Q5/Acquisition_2016Q5.txt": ["stray"],
        "fannie/2016Q3/performance_2016Q3.txt": ["stray"],
        "old/fannie/2016Q4/Performance_2016Q4.txt": ["stray"],
        **build_freddie_files(
            "Q12016",
            [freddie_loan_line("A")],
            [freddie_report_line("A", 201601, dq_status="R")],
        ),
        **build_freddie_files(
            "Q22015", [freddie_loan_line("A")], [freddie_report_line("A", 201505)]
        ),
        **build_freddie_files(
            "Q32015",
            [freddie_loan_line("G")],
            [freddie_report_line("G", text) for text in (201513, 20151, "201501 ")],
        ),
        "freddie/harp_historical_data1/harp_historical_data1.txt": [
            freddie_loan_line(
                "H", layouts.FREDDIE_HARP_ORIGINATION, pre_harp_loan_sequence_number="A"
            )
        ],
        "freddie/harp_historical_data1/harp_historical_data1_time.txt": [
            freddie_report_line("H", 201601, ddlpi=7)
        ],
    }
    lines = [(path, line) for path, file_lines in files.items() for line in file_lines]
    return [
        {"line_id": index, "file_path": path, "line_text": line}
        for index, (path, line) in enumerate(lines)
    ]
