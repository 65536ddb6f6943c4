"""Tests comparing column expressions with plain Python. Names and malformed strings are synthetic."""

import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.functions import dates, money, text

amounts = st.decimals(min_value=-(10**11), max_value=10**11, places=4)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression(F.col("value"))).collect())


def test_leading_day_parses_only_valid_iso_date_prefixes(spark):
    valid = [
        "2024-02-29",
        "2024-02-29T23:59:59",
        "2024-02-29 00:00:00.250",
        "2024-02-29junk",
    ]
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-2-29",
        "2024",
        " 2024-02-29",
        "02/29/2024",
    ]
    invalid += ["0000-01-01", "２０２４-02-29", "", None]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert evaluate_expression(spark, dates.leading_day, expected) == expected


def test_month_and_quarter_numbers_round_trip(spark):
    def round_trip(day):
        quarter = dates.year_and_quarter(
            dates.quarter_number(F.year(day), F.quarter(day))
        )
        return F.struct(
            dates.month_start(dates.month_number(day)), dates.quarter_label(*quarter)
        )

    expected = {
        date(2023, 12, 31): (date(2023, 12, 1), "2023Q4"),
        date(2024, 1, 1): (date(2024, 1, 1), "2024Q1"),
    }
    assert evaluate_expression(spark, round_trip, expected, "date") == expected


@given(st.lists(st.none() | amounts, min_size=1, max_size=50))
def test_monetary_sums_and_means_are_exact(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value decimal(18,4)")
    total = money.exact_sum("value")
    actual = df.agg(total, money.divide_to_cents(total, F.count("value"))).first()

    non_null = [value for value in values if value is not None]
    if non_null:
        mean = (sum(non_null) / len(non_null)).quantize(money.ONE_CENT, ROUND_HALF_UP)
        assert actual == (sum(non_null), mean)
    else:
        assert actual == (None, None)


def test_mean_just_below_half_cent_rounds_down(spark):
    expected = {
        Decimal("4999999.9999"): Decimal("0.00"),
        Decimal("5000000.0000"): Decimal("0.01"),
        Decimal("-5000000.0000"): Decimal("-0.01"),
    }

    def divide_by_billion(total):
        return money.divide_to_cents(total, F.lit(10**9))

    assert (
        evaluate_expression(spark, divide_by_billion, expected, "decimal(18,4)")
        == expected
    )


def test_rounded_mean_rounds_half_to_even(spark):
    expected = {2: 0, 6: 2, 10: 2, -6: -2, 7: 2}
    assert (
        evaluate_expression(
            spark, lambda total: money.rounded_mean(total, 4), expected, "long"
        )
        == expected
    )


def test_ceil_divide_rounds_up(spark):
    expected = {0: 0, 1: 1, 100: 1, 101: 2, -101: -1}
    assert (
        evaluate_expression(
            spark, lambda n: money.ceil_divide(n, F.lit(100)), expected, "long"
        )
        == expected
    )


def test_format_currency_uses_whole_dollars_separators_and_unsigned_zero(spark):
    cases = {
        "1234567.5": "$1,234,568",
        "2.5": "$2",
        "-4.6": "$-5",
        "-0.4": "$0",
        "999.5": "$1,000",
    }
    expected = {Decimal(number): formatted for number, formatted in cases.items()}
    assert (
        evaluate_expression(spark, money.format_currency, expected, "decimal(18,4)")
        == expected
    )


@given(
    st.lists(
        st.text("aEÉe\u0301\u0327ΣσİЖ \t\u00a0한\u1112\u1161\U0001f30d"), min_size=20
    )
)
def test_country_keys_match_python_unicode_normalization(spark, names):
    expected = {
        name: unicodedata.normalize("NFC", name.strip(" ")).lower() for name in names
    }
    assert evaluate_expression(spark, text.country_key, expected) == expected


def test_aliases_replace_whole_keys_only(spark):
    expected = {
        "u.s.a.": "usa",
        "united states": "usa",
        "u.s.a. west": "u.s.a. west",
        None: None,
    }
    actual = evaluate_expression(
        spark, lambda key: text.aliased(key, text.COUNTRY_ALIASES), expected
    )
    assert actual == expected
    assert evaluate_expression(
        spark, lambda key: text.aliased(key, {}), ["u.s.a."]
    ) == {"u.s.a.": "u.s.a."}


def test_name_keys_ignore_case_accents_and_punctuation(spark):
    expected = {"D'Ávila-Røde": "davilarode", "ЁЛКА": "елка", " - ": "", None: None}
    assert evaluate_expression(spark, text.name_key, expected) == expected


def test_placeholder_emails_and_phones_normalize_to_null(spark):
    # Synthetic contact details.
    emails = {" Ann@Shop.Example ": "ann@shop.example", "n/a": None, "": None}
    phones = {"(999) 000-1": "9990001", "999 000": None, "\u0669" * 7: None}
    assert evaluate_expression(spark, text.email_key, emails) == emails
    assert evaluate_expression(spark, text.phone_key, phones) == phones
