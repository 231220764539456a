"""Tests for column expressions, covering malformed values found in real data releases."""

import random
import re
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.functions import dates, employers, measures, numbers, text, wages
from sponsorscope.functions.urls import resolve_url
from tests.support import evaluate_column_function

EXAMPLES = {
    numbers.parse_number: {
        "85000": 85000.0,
        "\t-12.50 \n": -12.5,
        "9.5E4": 95000.0,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(
            [
                "85,000",
                "$90",
                "12d",
                "1f",
                "NaN",
                "Infinity",
                "1e999",
                "0x1p3",
                "1_0",
                "",
                ".",
                None,
            ]
        ),
        **dict.fromkeys(["\u00a05", "５", "1 2", "e5"]),
    },
    numbers.parse_int: {
        "7.0": 7,
        "2.5": 3,
        "-2.5": -3,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "x": None,
    },
    numbers.canonical_number: {
        "150000.0": "150000",
        "88753.600000000006": "88753.6",
        "1.5E5": "150000",
        " 42 ": "42",
        "12345678.5": "12345678.5",
        "-2.5e-5": "-0.000025",
        "2e23": "200000000000000000000000",
        "85,000.00": "85,000.00",
        "NaN": "NaN",
        None: None,
    },
    dates.parse_date: {
        "2024-03-04 00:00:00": date(2024, 3, 4),
        " 2024/3/4\n": date(2024, 3, 4),
        "2024-02-29T23:59:59-12:00": date(2024, 2, 29),
        "2024-03-04 whatever\nfollows": date(2024, 3, 4),
        **dict.fromkeys(
            [
                "2024",
                "45000",
                "03/04/2024",
                "2024-02-30",
                "2024-03/04",
                "2024-03-045",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            ["2024-03-04x", "2024-03-04\t10:00", "0000-01-01", "2024-13-01"]
        ),
    },
    dates.serial_to_date_text: {
        "45000": "2023-03-15 00:00:00",
        "45000.99": "2023-03-15 00:00:00",
        "-0.5": "1899-12-29 00:00:00",
        "2024-01-02": "2024-01-02",
        "1e300": "1e300",
        None: None,
    },
    text.trim_spaces: {
        "\u00a0 a b\u3000": "a b",
        "\ta\n": "\ta\n",
        " ": "",
        None: None,
    },
    employers.employer_key: {
        "Vex Co., Ltd.": "VEX",
        "vex l.l.p.": "VEX",
        "Vex & Co.": "VEX AND",
        "A&B Inc\t": "A AND B",
        "Vex.com Services, LLC": "VEX COM SERVICES",
        "Inc Vex Incline": "INC VEX INCLINE",
        "Caféß Corp Corporation": "CAF",
        "Vex L P C": "VEX L",
        "LLC": "LLC",
        "Co Ltd": "CO",
        "Vex" + " Inc" * 20_000: "VEX",
        **dict.fromkeys([" LLC", "---", "星河", "", None]),
    },
    employers.filing_tax_digits: {
        "12-3456789 ": "6789",
        "XX-XXX0042": "0042",
        "123": "123",
        None: None,
    },
    employers.petition_tax_digits: {
        "42": "0042",
        "123456": "1234",
        "x1-2": "0012",
        "XXXX": None,
        None: None,
    },
    employers.usable_tax_id: {
        "12-3456789": "123456789",
        "11-1111112": "111111112",
        "99-9999999": None,
        "123": None,
    },
    measures.decision: {
        "Amended Approval": "approval",
        "X Denial": "denial",
        "x approval": None,
        "Denial": None,
    },
    measures.petition_type: {
        "New  Employment  Approval": "new_employment",
        " Change of\tEmployer Denial": "change_of_employer",
        "Amended Pending": "amended_pending",
        "Amended Approval\n": "amended_approval_",
        None: None,
    },
}

# Reference resolution examples from RFC 3986, section 5.4.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(
            zip(
                examples,
                evaluate_column_function(spark, function, examples),
                strict=True,
            )
        )
        == examples
    )


def test_employer_key_matches_reference_implementation(spark):
    def normalize_name(name: str) -> str | None:
        cleaned_name = (
            re.sub("[^A-Za-z0-9]+", " ", name.replace("&", " AND ")).upper().rstrip()
        )
        return (
            re.sub(
                f"( ({'|'.join(employers.LEGAL_FORMS)}))+$", "", cleaned_name
            ).strip()
            or None
        )

    rng = random.Random(2)
    tokens = [
        "Vex",
        "l",
        "L",
        "p",
        "C",
        "co",
        "Corp",
        "oration",
        "INC",
        "ltd",
        "é",
        "ß",
        "&",
        "_",
        *" . , \n" * 2,
    ]
    names = ["".join(rng.choices(tokens, k=rng.randint(0, 10))) for _ in range(5000)]
    assert evaluate_column_function(spark, employers.employer_key, names) == [
        normalize_name(name) for name in names
    ]


def test_parse_int_supports_half_even_rounding(spark):
    rounded = evaluate_column_function(
        spark,
        lambda value: numbers.parse_int(value, half_even=True),
        ["2.5", "3.5", "2.7", "3e10"],
    )
    assert rounded == [2, 4, 3, None]


def test_canonical_number_returns_shortest_plain_decimal(spark):
    rng = random.Random(1)
    values = [
        float(f"{rng.uniform(-10, 10):.{rng.randrange(17)}f}e{rng.randrange(-25, 25)}")
        for _ in range(2000)
    ]
    expected = [np.format_float_positional(value + 0.0, trim="-") for value in values]
    assert (
        evaluate_column_function(
            spark, numbers.canonical_number, [f"{value:.17g}" for value in values]
        )
        == expected
    )


def test_whole_dollars_rounds_half_up_despite_floating_point_error(spark):
    amounts = [100.5, 101.5, 100.49999999999, 100.4999, None]
    assert evaluate_column_function(
        spark, numbers.whole_dollars, amounts, "amount double"
    ) == [101, 102, 101, 100, None]


def test_rates_round_half_up_to_four_decimal_places(spark):
    rounded = spark.range(10_000).selectExpr("round((2 * id + 1) / 20000, 4)").collect()
    assert [row[0] for row in rounded] == [
        float(Fraction(index + 1, 10_000)) for index in range(10_000)
    ]


def test_fiscal_year_starts_on_october_first(spark):
    input_dates = [date(2024, 9, 30), date(2024, 10, 1), date(2024, 12, 31), None]
    assert evaluate_column_function(
        spark, dates.fiscal_year, input_dates, "day date"
    ) == [2024, 2025, 2025, None]


def test_period_labels_start_in_october(spark):
    periods = [(2026, [1, 2, 6, 10, 12]), (2026, [9]), (2025, list(range(1, 13)))]
    schema = "year int, months array<int>"
    assert evaluate_column_function(
        spark, dates.trend_label, [*periods, (2020, None)], schema
    ) == [
        "Oct–Jun of FY2026 vs the same months of FY2025",
        "Sep–Sep of FY2026 vs the same months of FY2025",
        "full year FY2025 vs FY2024",
        None,
    ]
    assert evaluate_column_function(spark, dates.comparison_label, periods, schema) == [
        "FY2026 vs FY2025 (same 5 months)",
        "FY2026 vs FY2025 (same 1 months)",
        "FY2025 vs FY2024 (full year)",
    ]


def test_annualize_requires_exact_pay_unit_match(spark):
    rates = [
        (10.0, unit)
        for unit in (
            "Year",
            "Month",
            "Bi-Weekly",
            "Week",
            "Hour",
            "year",
            "Year ",
            None,
        )
    ]
    annual_wages = evaluate_column_function(
        spark, wages.annualize, rates, "rate double, unit string"
    )
    assert annual_wages == [10, 120, 260, 520, 20800, None, None, None]


def test_wage_limits_are_inclusive(spark):
    amounts = [14_999.99, 15_000.0, 1_000_000.0, 1_000_000.01, None]
    assert evaluate_column_function(
        spark, wages.is_plausible, amounts, "wage double"
    ) == [False, True, True, False, False]
    with pytest.raises(InvalidInputError):
        wages.WageLimits(low=2, high=1)


def test_denial_rate_requires_non_null_counts_and_minimum_decisions(spark):
    counts = [(15, 5), (14, 5), (0, 0), (30, None)]
    schema = "approved long, denied long"
    assert evaluate_column_function(spark, measures.denial_rate, counts, schema) == [
        0.25,
        5 / 19,
        None,
        None,
    ]
    assert evaluate_column_function(
        spark, lambda *cols: measures.denial_rate(*cols, 20), counts, schema
    ) == [0.25, None, None, None]


def test_resolve_url_follows_rfc_3986(spark):
    resolved = evaluate_column_function(
        spark,
        lambda link: resolve_url(F.lit("http://a/b/c/d;p?q"), link),
        URL_RESOLUTION_CASES,
    )
    assert (
        dict(zip(URL_RESOLUTION_CASES, resolved, strict=True)) == URL_RESOLUTION_CASES
    )
    pairs = [("https://a", "x%20y&amp;"), ("https://a/b", "c//d/../e")]
    resolved = evaluate_column_function(
        spark, resolve_url, pairs, "base string, link string"
    )
    assert resolved == ["https://a/x%20y&amp;", "https://a/c//e"]


def test_sql_string_escapes_quotes_backslashes_and_variables(spark):
    raw_text = "it's \\b ${spark.app.name} \\' %_\n"
    assert spark.sql(f"SELECT {text.sql_string(raw_text)}").first()[0] == raw_text
