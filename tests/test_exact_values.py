"""Values at the edges of their types: odd blanks, exponents, and clocks that are put forward."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relgate.functions.dates import elapsed_micros, round_to_minute
from relgate.functions.numbers import conform_double_decimal, conform_text_decimal
from relgate.functions.text import fold, fold_text, strip_trailing_blanks


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_values_ignore_the_session_zone(new_york):
    # At 2:00 on this day, clocks in New York jump to 3:00.
    rows = [(dt.datetime(2007, 3, 11, 1, 30), dt.datetime(2007, 3, 11, 2, 30, 10)), (dt.datetime(1899, 12, 31, 23, 59, 30), dt.datetime(2007, 3, 11, 2, 29, 30))]
    times = new_york.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = times.select(round_to_minute(F.col("a")), round_to_minute(F.col("b")), elapsed_micros(F.col("a"), F.col("b"))).collect()
    assert got[0][:] == (dt.datetime(2007, 3, 11, 1, 30), dt.datetime(2007, 3, 11, 2, 30), 3_610_000_000)
    assert got[1][:2] == (dt.datetime(1900, 1, 1), dt.datetime(2007, 3, 11, 2, 30))
    assert got[1][2] == (rows[1][1] - rows[1][0]) // dt.timedelta(microseconds=1)


def test_numbers_in_text(spark):
    texts = spark.createDataFrame([("12345\n",), ("12345",), ("-.5",), ("1.2.3",)], "t string")
    got = texts.select(*conform_text_decimal(F.col("t"), 9, 2)).collect()
    assert [tuple(r) for r in got] == [(None, "not_a_number"), (Decimal("12345.00"), None), (Decimal("-0.50"), None), (None, "not_a_number")]


@pytest.mark.parametrize("value", [1e21, -1.5e20, 1.2345e-7, 1e-4, 12345678.9, 1e7, 1.7976931348623157e308, 3e-300, 2.345, -0.0])
def test_doubles_in_plain_digits(spark, value):
    raw, number, issue = conform_double_decimal(F.col("x"), 5, 2)
    got = spark.createDataFrame([(value,)], "x double").select(raw, number, issue).first()
    assert float(got[0]) == value and "E" not in got[0]
    assert Decimal(got[0]) == Decimal(repr(value))
    assert (got[2] == "overflow") == (abs(value) > 1000)


def test_only_blanks_are_stripped(spark):
    texts = spark.createDataFrame([("abc  \n",), ("abc  ",), ("abc ",)], "t string")
    assert [len(r[0]) for r in texts.select(strip_trailing_blanks(F.col("t"))).collect()] == [6, 3, 4]


def test_forgiving_match(spark):
    # Full-width letters, no-break and zero-width blanks, soft hyphens and superscripts stay different.
    texts = ["Toyota ", "TOYOTA", "Ｔoyota", "toyota ", "toy​ota", "toy­ota", "Straße", "STRASSE", "é", "É", "x²", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(fold(F.col("t"))).collect()
    assert [r[0] for r in got] == [fold_text(t) for t in texts]
    assert len({r[0] for r in got}) == len(texts) - 3
