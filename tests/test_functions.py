"""Tests for the cleansing rules against hand-computed results, with and without ANSI mode."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import DateType, IntegerType

from starloom.functions import amounts, codes, dates, parsing, text
from tests.helpers import make_df, collect_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield an assertion helper; each case lists inputs `x`, `y`, `z`, then expected outputs."""

    def assert_cases(ddl, build_exprs, cases):
        num_inputs = len(ddl.split(","))
        input_df = make_df(spark, [row[:num_inputs] for row in cases], ddl)
        exprs = build_exprs(*map(col, input_df.columns))
        # Shuffle first to prevent constant folding, so the expressions run as generated code.
        shuffled_df = input_df.withColumn("n", monotonically_increasing_id()).orderBy(
            "n"
        )
        output_cols = [expr.alias(f"out_{n}") for n, expr in enumerate(exprs)]
        assert collect_rows(shuffled_df.select(output_cols)) == [
            row[num_inputs:] for row in cases
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_codes_ignore_case_and_spaces_but_not_tabs(check):
    mappings = (
        codes.MARITAL_STATUSES,
        codes.CRM_GENDERS,
        codes.PRODUCT_LINES,
        codes.ERP_GENDERS,
    )
    check(
        "x string",
        lambda x: [
            *(codes.decode_codes(x, mapping) for mapping in mappings),
            codes.normalize_country(x),
        ],
        [
            ("M", "Married", "Male", "Montain", "Male", "M"),
            (" s ", "Single", "N/A", "Others Sales", "N/A", "s"),
            ("f", "N/A", "Female", "N/A", "Female", "f"),
            ("Female", "N/A", "N/A", "N/A", "Female", "Female"),
            ("male ", "N/A", "N/A", "N/A", "Male", "male"),
            ("R ", "N/A", "N/A", "Road", "N/A", "R"),
            ("t", "N/A", "N/A", "Touring", "N/A", "t"),
            ("M\t", "N/A", "N/A", "N/A", "N/A", "M\t"),
            ("de", "N/A", "N/A", "N/A", "N/A", "Germany"),
            ("US", "N/A", "N/A", "N/A", "N/A", "United States"),
            (" USA", "N/A", "N/A", "N/A", "N/A", "United States"),
            ("  ", "N/A", "N/A", "N/A", "N/A", "N/A"),
            (None, "N/A", "N/A", "N/A", "N/A", "N/A"),
        ],
    )


def test_keys_are_split_and_normalized(check):
    check(
        "x string",
        lambda x: [
            *text.split_product_key(x),
            text.strip_prefix(x, "NAS"),
            text.remove_chars(x, "-"),
        ],
        [
            ("AB-CD-PR-1", "AB_CD", "PR-1", "AB-CD-PR-1", "ABCDPR1"),
            ("A-B–", "A_B–", "", "A-B–", "AB–"),
            ("NASNAS1", "NASNA", "1", "NAS1", "NASNAS1"),
            ("nasCU1", "nasCU", "", "CU1", "nasCU1"),
            (" NAS1", " NAS1", "", " NAS1", " NAS1"),
            ("NAS", "NAS", "", "", "NAS"),
            (None, None, None, None, None),
        ],
    )


def test_only_ascii_spaces_count_as_padding(check):
    check(
        "x string",
        lambda x: [
            text.trim_text(x),
            text.is_padded(x),
            text.normalize_join_key(x),
            text.normalize_order_number(x),
        ],
        [
            (" é b ", "é b", True, " É B", "É B"),
            ("\ta ", "\ta ", False, "\tA ", "\tA "),
            ("  ", "", True, "", None),
            ("", "", False, "", None),
            (None, None, None, None, None),
        ],
    )


def test_integer_date_parsing_matches_strptime(check):
    def reference_parse(number):
        try:
            return (
                datetime.strptime(str(number), "%Y%m%d").date()
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    numbers = [
        year * 10000 + month * 100 + day
        for year in (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)
        for month in (*range(14), 99)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    ]
    numbers += [0, -20240101, 2024011, 2**31 - 1, -(2**31)]
    cases = [(number, reference_parse(number)) for number in numbers]
    check("x int", lambda x: [dates.parse_yyyymmdd(x)], [*cases, (None, None)])


def test_start_dates_are_accepted_as_dates_or_integers(check):
    check(
        "x int, y date",
        lambda x, y: [
            dates.coerce_date(x, IntegerType()),
            dates.coerce_date(y, DateType()),
        ],
        [
            (20240229, date(2020, 1, 1), date(2024, 2, 29), date(2020, 1, 1)),
            (7, None, None, None),
        ],
    )


def test_nulls_future_birth_dates_and_computes_age(check):
    as_of = date(2026, 3, 1)
    check(
        "x date",
        lambda x: [dates.null_if_future(x, as_of), dates.age_in_years(x, as_of)],
        [
            (as_of, as_of, 0),
            (date(2026, 3, 2), None, -1),
            (date(2016, 2, 29), date(2016, 2, 29), 10),
            (date(1916, 3, 2), date(1916, 3, 2), 109),
            (None, None, None),
        ],
    )


def test_crm_gender_takes_precedence_when_known(check):
    check(
        "x string, y string",
        lambda x, y: [codes.coalesce_known(x, y)],
        [
            ("Male", "Female", "Male"),
            ("N/A", "Female", "Female"),
            ("N/A", None, "N/A"),
            (None, "Male", "Male"),
        ],
    )


def test_amount_and_price_repairs_use_raw_values(check):
    def build_exprs(amount, quantity, price):
        new_amount = amounts.repair_amount(amount, quantity, price)
        new_price = amounts.repair_price(amount, quantity, price)
        return [
            new_amount,
            new_price,
            amounts.is_inconsistent(new_amount, quantity, new_price),
        ]

    check(
        "x double, y int, z double",
        build_exprs,
        [
            (20.0, 2, 10.0, 20.0, 10.0, False),
            (None, 2, 10.0, 20.0, 10.0, False),
            (-20.0, 2, 10.0, 20.0, 10.0, False),
            (50.0, 2, 10.0, 20.0, 10.0, False),
            (7.0, 2, None, 7.0, 3.5, False),
            (20.0, 2, -10.0, 20.0, 10.0, False),
            (50.0, 2, -10.0, 20.0, 25.0, True),
            (50.0, 2, 0.0, 0.0, 25.0, True),
            (None, 2, -10.0, 20.0, None, True),
            (-20.0, 2, None, None, -10.0, True),
            (-20.0, -2, 10.0, -20.0, 10.0, True),
            (20.0, 0, None, 20.0, None, True),
            (20.0, 0, 10.0, 0.0, 10.0, True),
            (20.0, None, 10.0, 20.0, 10.0, True),
        ],
    )


def test_half_cents_round_away_from_zero(check):
    check("x double", lambda x: [amounts.to_cents(x)], [(0.125, 0.13), (-0.125, -0.13)])


def test_parsers_enforce_strict_formats(check):
    all_null = (None, None, None, None)
    check(
        "x string",
        lambda x: [
            parsing.parse_integer(x, "int"),
            parsing.parse_integer(x),
            parsing.parse_double(x),
            parsing.parse_iso_date(x),
        ],
        [
            (" +007 ", 7, 7, 7.0, None),
            ("0" * 40 + "1", 1, 1, 1.0, None),
            ("-2147483648", -(2**31), -(2**31), -(2.0**31), None),
            ("2147483648", None, 2**31, 2.0**31, None),
            ("9223372036854775808", None, None, 2.0**63, None),
            ("12.0", None, None, 12.0, None),
            ("-.5E+1", None, None, -5.0, None),
            ("5.", None, None, 5.0, None),
            (" 2024-02-29 ", None, None, None, date(2024, 2, 29)),
            *(
                (invalid, *all_null)
                for invalid in ("1e999", "NaN", "Infinity", "1d", "0x10", ".", "-", "")
            ),
            *(
                (invalid, *all_null)
                for invalid in ("\t1", "1\n", "1\r", "1 2", "١٢", "1_000", None)
            ),
            *(
                (invalid, *all_null)
                for invalid in ("2023-02-29", "2024-1-01", "0000-01-01", "2024-01-01T0")
            ),
        ],
    )
