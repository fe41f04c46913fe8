"""Test column expressions. The malformed values are synthetic."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from storepanel.functions.csv import parse_value, split_fields, unquote
from storepanel.functions.dates import iso_weekday, week_start
from storepanel.functions.numeric import percent_change, round_half_even, smape_term
from storepanel.functions.retail import promo2_is_running, promo2_schedule
from tests.support import date, make_df


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_round_half_even_rounds_scaled_double(spark):
    values = (0.125, 0.375, 1.015, -0.001)
    rounded = evaluate(spark, *(round_half_even(lit(value), 2) for value in values))
    assert rounded == [0.12, 0.38, 1.01, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_percent_change_from_zero_is_null(spark):
    changes = [percent_change(lit(before), lit(50.0)) for before in (40.0, 0.0)]
    assert evaluate(spark, *changes) == [25.0, None]


def test_smape_terms(spark):
    pairs = [(100, 110), (0, 0), (50, 0), (-5, 5), (None, 1)]
    terms = evaluate(spark, *(smape_term(lit(a), lit(f)) for a, f in pairs))
    assert terms == [pytest.approx(2000 / 210), 0.0, 200.0, 200.0, None]


def test_weeks_start_on_monday(spark):
    sunday = lit(date("2015-01-04"))
    assert evaluate(spark, iso_weekday(sunday), week_start(sunday)) == [
        7,
        date("2014-12-29"),
    ]


def test_promo2_start_date_uses_iso_week(spark):
    store = {"store": 1, "promo2": 1, "promo2_since_year": 2015, "promo2_since_week": 1}
    stores_df = make_df(spark, "stores", [store | {"promo_interval": "DEC , July"}])
    days = ["2014-12-28", "2014-12-29", "2015-01-05", "2015-07-01"]
    result_df = stores_df.select(
        *(promo2_is_running(promo2_schedule(), lit(date(d))) for d in days)
    )
    assert list(result_df.first()) == [False, True, False, True]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"12": 12, "-3.0": -3, "007": 7},
            ["1.5", "1.00", "+4", "2147483648", "٣", "1\n"],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1e3", "-"],
        ),
        (
            "double",
            {"570": 570.0, "-0.25": -0.25},
            ["1.", ".5", "Infinity", "9" * 400, "1d"],
        ),
        (
            "date",
            {"2012-02-29": date("2012-02-29")},
            ["2013-02-29", "2013-1-5", "0000-01-01"],
        ),
        ("string", {"na": "na"}, ["", "NA", "NaN"]),
    ],
)
def test_values_are_parsed_strictly(spark, kind, readable, unreadable):
    values = evaluate(
        spark, *(parse_value(lit(text), kind) for text in [*readable, *unreadable])
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ",aß再', max_size=6), min_size=1, max_size=5), min_size=20
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = lit(buffer.getvalue().splitlines())
    fields = transform(lines, lambda line: transform(split_fields(line), unquote))
    [parsed] = evaluate(spark, fields)
    assert parsed == [[field.strip(" ") for field in record] for record in records]


def test_long_quoted_field_is_not_truncated(spark):
    comment = 'a,"b" ' * 100_000 + "end"
    line = lit('1,"' + comment.replace('"', '""') + '",2')
    assert evaluate(spark, transform(split_fields(line), unquote)) == [
        ["1", comment, "2"]
    ]
