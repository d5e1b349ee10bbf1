"""Check column expressions against expected values computed in plain Python."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tillwright.functions import dates, labels, money, text
from tillwright.functions.free_form_dates import parse_free_form_date


def evaluate(spark, expression, values, data_type="string"):
    """Return a dict mapping each value of the input column ``x`` to the expression's result."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_string_formats(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "2024-3-4": date(2024, 3, 4),
        "  2024-03-10 02:30:00 ": date(2024, 3, 10),
        "2024-03-04T1:2:3": date(2024, 3, 4),
        "03/04/2024": date(2024, 3, 4),
        "13/04/2024": date(2024, 4, 13),
        "4-13-2024": date(2024, 4, 13),
        "29-2-2024": date(2024, 2, 29),
        "4 mAr 2024": date(2024, 3, 4),
        "MAR 04, 2024": date(2024, 3, 4),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    invalid_dates = (
        "1677-09-21|2262-04-12|45292|2024|2024-03|2023-02-29|29/2/2023|13/13/2024|0/1/2024|3/4-2024"
        "|3/4/24|2024-03-04 24:00:00|2024-03-04 10:00|2024-03-04\n|\t2024-03-04|31 Apr 2024"
        "|4 March 2024|4 Xyz 2024|Mar 4 2024|True|"
    )
    expected |= dict.fromkeys([*invalid_dates.split("|"), None])
    assert evaluate(spark, dates.parse_date("x", lit("str")), expected) == expected


def test_excel_serial_dates_are_floored_and_range_checked(spark):
    expected = {
        "45292": date(2024, 1, 1),
        " 45292.999 ": date(2024, 1, 1),
        "0": date(1899, 12, 30),
        "-0.5": date(1899, 12, 29),
        **dict.fromkeys(
            ["999999", "-999999", "1e300", "NaN", "Infinity", "2024-01-01", "", None]
        ),
    }
    assert evaluate(spark, dates.parse_date("x", lit("float")), expected) == expected


def test_free_form_dates_round_trip(spark):
    formats = [
        "%A, %B %d, %Y",
        "%a %d %b %y",
        "%d-%b-%Y",
        "%d%b%Y",
        "%b. %d '%y",
        "%Y %B %d",
        "%m/%d/%y",
        "%m.%d.%Y 11:59 PM",
        "%Y/%m/%d",
        "%Y%m%d",
        "%Y%m%dT235900Z",
        "%Y-%m-%dT23:30:00.123456+05:30",
        "%Y-%m-%d 00:10:00-0800",
        "%a, %d %b %Y 23:59:59 GMT",
        "%a %b %d 10:15:00 PST %Y",
        "%a %b %d %Y 01:02:03 GMT+0100 (Central European Time)",
        "\u00a0on the %dth of %B %Y at 5pm",
    ]
    days = [
        date(1969, 1, 1) + timedelta(days=offset) for offset in range(0, 36500, 173)
    ]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    assert evaluate(spark, parse_free_form_date("x"), expected) == expected


def test_free_form_dates_resolve_ambiguity_and_reject_invalid_input(spark):
    expected = {
        "3/4/24": date(2024, 3, 4),
        "13.4.24": date(2024, 4, 13),
        "99-12-31": date(1999, 12, 31),
        "Sept 2024": date(2024, 9, 1),
        "2024-09": date(2024, 9, 1),
        "9/2024": date(2024, 9, 1),
    }
    invalid_dates = (
        "45292|March 5|31 April 2024|maybe 5 2024|order 1 2 2024|1 2 3 4|5 May June 2024"
        "|1/1/1500|--|"
    )
    expected |= dict.fromkeys(
        [*invalid_dates.split("|"), None, "9" * 40, " " * 5000 + "x"]
    )
    assert evaluate(spark, parse_free_form_date("x"), expected) == expected

    day_first = {
        "3/4/24": date(2024, 4, 3),
        "4/13/24": date(2024, 4, 13),
        "2024-3-4": date(2024, 3, 4),
    }
    assert (
        evaluate(spark, parse_free_form_date("x", day_first=True), day_first)
        == day_first
    )


def test_free_form_dates_ignore_times_and_time_zones(spark):
    date_strings = [
        "2024-03-05+05:30",
        "2024-03-05-05:00",
        "2024-03-05Z",
        "5 March 2024 UTC",
        "March 5, 2024 10:00 SGT",
        "2024-03-05 10:00 Asia/Kolkata",
        "2024-03-05T10:00+05:30[Asia/Kolkata]",
        "5 March 2024 10.30am",
        "5 March 2024 at 22.30",
        "10:30-5 March 2024",
        "20240305103000",
    ]
    expected = dict.fromkeys(date_strings, date(2024, 3, 5)) | {
        "5 March 10.30am": None,
        "10:30-05/03/2024": date(2024, 5, 3),
        "10:30 Oct 5 2024": date(2024, 10, 5),
    }
    assert evaluate(spark, parse_free_form_date("x"), expected) == expected


def test_mask_contact_matches_python_strip_lower_and_sha256(spark):
    # Synthetic contacts, padded with each whitespace character.
    contacts = [f"{space}Zoë.ÖZ@Example.com{space}" for space in text.WHITE_SPACE]
    contacts += [
        "",
        " \n",
        "+1 555-0100",
        "\u200bzero width",
        "İSTANBUL",
        "ΟΔΥΣΣΕΥΣ",
        "📦 A",
    ]
    expected = {
        value: hashlib.sha256(value.strip().lower().encode()).hexdigest()
        for value in contacts
    }
    assert evaluate(spark, text.mask_contact("x"), [*contacts, None]) == expected | {
        None: None
    }


def test_standardize_category_maps_aliases_and_canonical_labels(spark):
    expected = {label: label for label in labels.CATEGORY_SPELLINGS}
    expected |= {
        "\u00a0ELEC\t": "Electronics",
        "Home": "Home Appliances",
        "cloth": "Clothing",
    }
    expected |= dict.fromkeys(["home  appliances", "Électronics", "toys", "", None])
    assert evaluate(spark, labels.standardize_category("x"), expected) == expected


def test_is_failed_ignores_case_but_not_whitespace(spark):
    expected = {
        "failed": True,
        "FAILED": True,
        " failed": False,
        "pending": False,
        None: False,
    }
    assert evaluate(spark, labels.is_failed("x"), expected) == expected


def test_line_revenue_matches_numpy_rounding_and_sums_exactly(spark):
    rng = Random(1)
    lines = [(1, 0.25, 0.5), (1, 0.75, 0.5)] + [
        (
            rng.randint(1, 50),
            rng.randint(1, 10**9) / 100,
            rng.choice([0.05, 0.125, 0.15, 1.5]),
        )
        for _ in range(3000)
    ]
    expected = [
        float(np.round(quantity * price * (1 - discount), 2))
        for quantity, price, discount in lines
    ]
    df = spark.createDataFrame(lines, "q bigint, p double, d double")
    revenues = df.select(money.line_revenue("q", "p", "d").alias("revenue"))
    assert [row.revenue for row in revenues.collect()] == expected
    assert expected[:2] == [0.12, 0.38]

    total = float(sum(Decimal(repr(amount)) for amount in expected))
    for partitions in (1, 7):
        assert (
            revenues.repartition(partitions).agg(money.money_sum("revenue")).first()[0]
            == total
        )


def test_format_currency(spark):
    expected = {
        3400.12: "$3,400.12",
        -5.5: "$-5.50",
        -0.0: "$0.00",
        1e12: "$1,000,000,000,000.00",
        None: None,
    }
    assert evaluate(spark, money.format_currency("x"), expected, "double") == expected
