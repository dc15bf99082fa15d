import ipaddress
import re
import unicodedata

import pytest

from lienbook.llm.entities import GIVEN_NAMES
from lienbook.llm.surrogates import assign_surrogates, replace_personal_data
from lienbook.session import create_small_dataframe
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

# All people, addresses, numbers and keys in this file are synthetic test data.
TEXTS = {
    1: "Write to jo.81@mail7.example.com or JO.81@MAIL7.EXAMPLE.COM!! not jo.82@mail7.example.com.",
    2: "Call +1 (017) 555-7713 or 017-555-7713, from 203.0.113.7.",
    3: "Card 4000 1234 5678 9010, again 4000123456789010; IBAN DE89 3704 0044 0532 0130 00; SSN 000-12-3456",
    4: f'token = "{"0123456789abcdef" * 2}" AKIA{"ABCD2345" * 2} password: hunter2hunter2',
    5: "Anna Schmidt met Dr. Weber. Later Schmidt thanked Anna, and Ольга Иванова wrote to Иван Петров.",
    6: "Version 2.0.1.4.5 of 2016 costs 1,200 dollars under the Apache License.",
    7: None,
    8: "",
    9: "plain " * 100_000 + "jo.81@mail7.example.com",
    10: "Prof. Dr. Priya Raman, Anna Smith-Jones, John F. O'Brien, Mary Jane McDonald and Hans van der Berg met Raman.",
}
ROWS = [*TEXTS.items(), (2, TEXTS[2]), (None, TEXTS[1])]


@pytest.fixture(scope="module")
def frame(spark):
    return replace_personal_data(documents(spark, ROWS), "test key")


@pytest.fixture(scope="module")
def result(frame):
    rows = frame.collect()
    assert len(rows) == len(ROWS) and rows[0].names == "names"
    return {row.doc_id: row for row in rows}


def surrogates(row):
    return [surrogate.text for surrogate in row.surrogates]


def test_texts_without_pii_are_unchanged(result):
    assert [
        (result[doc_id].text, result[doc_id].surrogates) for doc_id in (6, 7, 8)
    ] == [(TEXTS[doc_id], []) for doc_id in (6, 7, 8)]


def test_surrogates_are_consistent_across_casing_and_documents(result):
    email, upper_email, other_email = surrogates(result[1])
    assert (
        result[1].text
        == result[None].text
        == f"Write to {email} or {email.upper()}!! not {other_email}."
    )
    assert (
        upper_email == email.upper()
        and len({email, other_email, "jo.81@mail7.example.com"}) == 3
    )
    assert re.fullmatch(r"[a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", email)
    assert result[9].text == "plain " * 100_000 + email


def test_surrogates_preserve_formats_and_have_valid_check_digits(result):
    long_phone, short_phone, address = surrogates(result[2])
    assert (
        long_phone == "+1 ({}) {}-{}".format(*short_phone.split("-"))
        and short_phone not in TEXTS[2]
    )
    assert str(ipaddress.ip_address(address)) not in TEXTS[2]

    spaced_card, card, iban, ssn = surrogates(result[3])
    assert (
        spaced_card == " ".join(re.findall("....", card))
        and card[0] == "4"
        and card not in TEXTS[3]
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    compact_iban = iban.replace(" ", "")
    assert (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
        == 1
        and iban not in TEXTS[3]
    )
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn)

    assert re.fullmatch(
        r'token = "[0-9a-f]{32}" AKIA[A-Z0-9]{16} password: ([a-z]{6}\d){2}',
        result[4].text,
    )
    assert not any(surrogate in TEXTS[4] for surrogate in surrogates(result[4]))


def test_name_surrogates_preserve_gender_script_and_coreference(result):
    anna, schmidt, weber, surname_only, given_name_only, olga, ivanova, ivan, petrov = (
        surrogates(result[5])
    )
    assert (surname_only, given_name_only) == (schmidt, anna) and len(
        {schmidt, weber, "Schmidt", "Weber"}
    ) == 4
    assert anna in GIVEN_NAMES["latin", "female"].split() and anna != "Anna"
    assert (
        olga in GIVEN_NAMES["cyrillic", "female"].split()
        and ivan in GIVEN_NAMES["cyrillic", "male"].split()
    )
    assert (
        ivanova.endswith("ова")
        and petrov.endswith("ов")
        and ivanova.istitle()
        and ivanova != "Иванова"
    )
    assert all(
        unicodedata.name(letter).startswith("CYRILLIC") for letter in ivanova + petrov
    )


def test_replaces_every_part_of_multiword_names(result):
    originals = "Priya Raman Anna Smith Jones John Brien Mary Jane McDonald Hans Berg Raman".split()
    replacements = surrogates(result[10])
    assert (
        all(old != new for old, new in zip(originals, replacements, strict=True))
        and replacements[1] == replacements[-1]
    )
    assert result[
        10
    ].text == "Prof. Dr. {} {}, {} {}-{}, {} F. O'{}, {} {} {} and {} van der {} met {}.".format(
        *replacements
    )


def test_plan_has_no_python_udfs(frame):
    assert not re.search(
        "Python|Pandas|Arrow", frame._jdf.queryExecution().executedPlan().toString()
    )


def test_surrogates_are_unique_and_key_dependent_in_small_value_space(spark):
    originals = [f"{number:03}" for number in range(0, 1000, 12)]
    df = create_small_dataframe(
        spark,
        [("phone", value) for value in originals * 2],
        "kind string, value string",
    )
    mapping, other_mapping = (
        dict(collect_sorted_rows(assign_surrogates(df, key), "value", "surrogate"))
        for key in ("one", "other")
    )
    assert list(mapping) == originals and mapping != other_mapping
    assert len({*mapping.values(), *originals}) == 2 * len(originals) and all(
        len(value) == 3 for value in mapping.values()
    )


def test_format_is_widened_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr("lienbook.llm.surrogates.ATTEMPTS_IN_FORMAT", 1)
    df = create_small_dataframe(
        spark, [("phone", digit) for digit in "0123456789"], "kind string, value string"
    )
    assigned = {
        surrogate
        for (surrogate,) in collect_sorted_rows(
            assign_surrogates(df, "key"), "surrogate"
        )
    }
    assert len(assigned) == 10 and min(map(len, assigned)) > 1


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "key").count() == 0
