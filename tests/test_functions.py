from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from lienbook.functions import finance, keys, months, parsing
from lienbook.session import configured, create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Yield a function that applies a column expression to input values and returns a value-to-result dict."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(spark, zip(values), f"value {data_type}")
        return dict(df.select("value", expression(F.col("value"))).collect())

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_integer_follows_file_format(evaluate):
    valid = {"7": 7, " 007 ": 7, "-12": -12, "999999999": 999999999}
    invalid = dict.fromkeys(
        [
            "",
            "  ",
            "+1",
            "1.0",
            "1e3",
            "1 2",
            "\t1",
            "1\n",
            "1234567890",
            "٣",
            "X",
            None,
        ]
    )
    assert evaluate(parsing.parse_integer, valid | invalid) == valid | invalid


def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(
    evaluate,
):
    valid = {
        "1.0005": "1.001",
        " -1.0005 ": "-1.001",
        "0004": "4",
        "9999.9994": "9999.999",
        "0." + "0" * 60: "0",
    }
    cases = {text: Decimal(value) for text, value in valid.items()}
    cases |= dict.fromkeys(
        ["9999.9995", "10000", "9" * 50, ".5", "5.", "1,000", "1e2", "NaN", " "]
    )
    assert (
        evaluate(lambda text: parsing.parse_decimal(text, "decimal(7,3)"), cases)
        == cases
    )


def test_date_parsers_accept_only_valid_dates(evaluate):
    cases = {"3/2005": date(2005, 3, 1), "12/1000": date(1000, 12, 1)}
    cases |= dict.fromkeys(
        ["13/2006", "0/2006", "3/05", "3/0999", " 3/2005", "003/2005"]
    )
    assert evaluate(parsing.parse_month_year, cases) == cases

    cases = {
        "2/29/2016": date(2016, 2, 29),
        "01/02/2003": date(2003, 1, 2),
        "2/29/2015": None,
        "2015-01-01": None,
    }
    assert evaluate(parsing.parse_month_day_year, cases) == cases

    cases = {200503: date(2005, 3, 1)} | dict.fromkeys(
        [200600, 200613, 20061, 2006011, -200601, None]
    )
    assert evaluate(parsing.parse_year_month, cases, "int") == cases


def test_buckets_are_exact_and_round_down(evaluate):
    cases = {
        Decimal(value): Decimal(lower_bound)
        for value, lower_bound in {
            "5.8": "5.8",
            "5.899": "5.8",
            "-0.05": "-0.1",
        }.items()
    }
    assert (
        evaluate(
            lambda value: finance.bucket(value, Decimal("0.1")), cases, "decimal(7,3)"
        )
        == cases
    )
    cases = {Decimal("6.374"): Decimal("6.25"), Decimal("6.375"): Decimal("6.375")}
    assert (
        evaluate(
            lambda value: finance.bucket(value, Decimal("0.125")), cases, "decimal(7,3)"
        )
        == cases
    )
    cases = {719: 710, 720: 720, -1: -10, None: None}
    assert evaluate(lambda value: finance.bucket(value, 10), cases, "int") == cases


def test_denoise_removes_only_floating_point_error(evaluate):
    cases = {79.99999999999999: 80.0, 79.999999: 79.999999}
    assert evaluate(finance.denoise, cases, "double") == cases


def test_annualize_returns_fraction_and_cpr_returns_percentage(evaluate):
    assert evaluate(finance.annualize, [0.01], "double")[0.01] == approx(0.11361513)
    assert evaluate(finance.cpr, [0.01, None], "double") == {
        0.01: approx(11.361513),
        None: None,
    }


def test_month_number_round_trips_to_month_start(evaluate):
    cases = {date(2005, 12, 31): date(2005, 12, 1), date(2006, 1, 1): date(2006, 1, 1)}
    assert (
        evaluate(
            lambda date_col: months.month_start(months.month_number(date_col)),
            cases,
            "date",
        )
        == cases
    )


def test_loan_ids_never_collide(evaluate):
    sequence_numbers = [
        "000000000000",
        "000000000001",
        "1",
        "F106Q1000001",
        "f106q1000001",
        "ZZZZZZZZZZZZ",
        "",
        "é",
    ]
    loan_ids = [
        loan_id
        for agency in (0, 1)
        for loan_id in evaluate(
            lambda number, agency=agency: keys.loan_id(F.lit(agency), number),
            sequence_numbers,
        ).values()
    ]
    assert None not in loan_ids
    assert len(set(loan_ids)) == 2 * len(sequence_numbers)


def test_geo_key_formats_state_and_county(evaluate):
    assert evaluate(keys.geo_key, ["CA", None]) == {"CA": "us-ca", None: None}
    cases = {7: "us-ca-007", 1234: "us-ca-1234", None: None}
    assert (
        evaluate(lambda county: keys.geo_key(F.lit("CA"), county), cases, "int")
        == cases
    )


def test_current_ltv_reflects_amortisation_and_house_prices(spark):
    schema = "ocltv int, oltv int, owed int, original_upb int, hpi_at_origination double, hpi double"
    rows = [
        (None, 80, 90, 100, 200.0, 150.0),
        (90, 80, 100, 100, 1.0, 1.0),
        (90, 80, 100, 0, 1.0, 1.0),
    ]
    actual = (
        create_small_dataframe(spark, rows, schema)
        .select(finance.current_ltv("owed"))
        .collect()
    )
    assert [row[0] for row in actual] == [approx(96), 90, None]


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = create_small_dataframe(
        spark,
        [(700, 100), (800, 300), (None, 600), (500, None)],
        "score int, weight int",
    )
    assert df.select(finance.weighted_mean("score", "weight")).first()[0] == 775
