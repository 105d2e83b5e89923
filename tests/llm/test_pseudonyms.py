"""Round-trip and format validation tests for pseudonyms. All keys and identifiers are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import array, col, lit

from starloom.llm.feistel import Feistel
from starloom.llm.pseudonyms import CAUTIOUS_FORMATS, FORMATS, pseudonymize, restore
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    check_passthrough_and_collect,
    passes_luhn,
    uses_python_workers,
)

KEY = "a key made up for the tests"

IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+442079460958": "phone",
    "192.0.2.17": "ip",
    "Ann.Lee7@mail.example.com": "email",
    "ann.lee7@MAIL.example.com": "email",
    "0123456789abcdef0123456789ABCDEF01234567": "token",
}
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "1900-02-29",
        "2100-01-01",
    ),
    *(
        "256.0.2.17",
        "1.2.3.4.5",
        "x4111111111111111",
        "version 2.0 of 2024",
        "ann@localhost",
    ),
]


def passes_mod_97(value):
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def as_day(value):
    date_format = (
        "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
    )
    return datetime.strptime(value, date_format)


def shape(value):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def pseudonyms(spark, values, key=KEY, formats=FORMATS):
    docs = documents(spark, enumerate(values))
    rows = check_passthrough_and_collect(
        pseudonymize(docs.withColumn("old", docs.text), key, formats)
    )
    return {row["old"]: (row["text"], row["replaced"]) for row in rows}


def test_feistel_network_is_invertible_permutation(spark):
    digits = array(col("id") % 3, col("id") % 5, col("id") % 7)
    radices = lit([3, 5, 7])
    permuted_col = Feistel(KEY).permute(digits, radices, lit("tweak"))
    restored_col = Feistel(KEY, inverse=True).permute(
        permuted_col, radices, lit("tweak")
    )
    rows = spark.range(105).select(digits, permuted_col, restored_col).collect()
    original, permuted, restored = zip(*rows, strict=True)
    assert sorted(permuted) == sorted(original) and restored == original
    assert sum(a == b for a, b in zip(original, permuted, strict=True)) < 6


def test_pseudonyms_are_valid_consistent_and_key_dependent(spark):
    results = pseudonyms(spark, [*IDENTIFIERS, *INVALID_IDENTIFIERS])
    other_key_results = pseudonyms(spark, IDENTIFIERS, "another key")
    validators = {
        "card": passes_luhn,
        "iban": passes_mod_97,
        "date": as_day,
        "ip": ip_address,
    }
    for value, kind in IDENTIFIERS.items():
        pseudonym, kinds = results[value]
        assert kinds == [kind] and shape(pseudonym) == shape(value)
        assert pseudonym not in (value, other_key_results[value][0]) and validators.get(
            kind, bool
        )(pseudonym)
    assert all(results[value] == (value, []) for value in INVALID_IDENTIFIERS)

    replacements = {value: pseudonym for value, (pseudonym, _) in results.items()}
    assert (
        replacements["4111 1111 1111 1111"].replace(" ", "")
        == replacements["4111111111111111"]
    )
    assert (
        replacements["Ann.Lee7@mail.example.com"].lower()
        == replacements["ann.lee7@MAIL.example.com"].lower()
    )
    assert replacements["+1 (202) 555-0143"][-8:] == replacements["202-555-0143"][-8:]
    assert (
        len(
            {
                as_day(replacements[day])
                for day in ("2000-02-29", "29.02.2000", "02/29/2000")
            }
        )
        == 1
    )


def assert_restored(spark, results, formats=FORMATS):
    masked_df = documents(
        spark, enumerate(pseudonym for pseudonym, _ in results.values())
    )
    assert_rows_equal(
        restore(masked_df, KEY, formats).select("doc_id", "text"),
        list(enumerate(results)),
    )


def test_cautious_formats_mask_mistyped_cards_and_keep_them_invalid(spark):
    prefixes = ("411111111111111", "5500 0000 0000 000")
    cards = [
        f"{prefix}{check_digit}" for prefix in prefixes for check_digit in range(10)
    ]
    serial = "41111111111111112"
    results = pseudonyms(spark, [*cards, serial], formats=CAUTIOUS_FORMATS)
    for card in cards:
        pseudonym, kinds = results[card]
        assert kinds == ["card" if passes_luhn(card) else "mistyped_card"]
        assert pseudonym[:-1] != card[:-1] and shape(pseudonym) == shape(card)
        assert passes_luhn(pseudonym) == passes_luhn(card)
    assert results[serial] == (serial, [])
    assert_restored(spark, results, CAUTIOUS_FORMATS)


def test_month_name_and_numeric_dates_get_consistent_pseudonyms(spark):
    def format_variants(day):
        return [
            f"{day:%Y-%m-%d}",
            f"{day:%B} {day.day}, {day:%Y}",
            f"{day.day} {day:%B %Y}",
        ]

    dates = [date(2000, 2, 29) + timedelta(27 * step) for step in range(14)]
    invalid_dates = [
        "30 February 2000",
        "April 31, 1990",
        "5 March 1850",
        "May 1990",
        "5 Marching 1990",
    ]
    results = pseudonyms(
        spark,
        [*(value for day in dates for value in format_variants(day)), *invalid_dates],
    )
    for day in dates:
        replacements = [results[value][0] for value in format_variants(day)]
        assert (
            replacements
            == format_variants(as_day(replacements[0]))
            != format_variants(day)
        )
    assert all(results[value] == (value, []) for value in invalid_dates)
    assert_restored(spark, results)


def test_pseudonymize_and_restore_round_trip(spark):
    rng = random.Random(6)
    values = [*IDENTIFIERS, *INVALID_IDENTIFIERS]
    rows = [(n, f"É ({'), see '.join(rng.choices(values, k=4))}.") for n in range(40)]
    rows += [(50, f"{'a' * 300_000} {'1 ' * 300_000}at 192.0.2.17"), *EDGE_CASE_ROWS]
    masked_df = pseudonymize(documents(spark, rows).repartition(2), KEY)
    assert not uses_python_workers(masked_df)
    masked_rows = [
        (row["doc_id"], row["text"]) for row in check_passthrough_and_collect(masked_df)
    ]
    assert not any(
        f" {value}" in (text or "") for _, text in masked_rows for value in IDENTIFIERS
    )
    assert set(EDGE_CASE_ROWS) <= set(masked_rows)
    assert_rows_equal(
        restore(documents(spark, masked_rows), KEY).select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), "")
