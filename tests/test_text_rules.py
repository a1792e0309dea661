"""Golden cases for the money, date, duration and number conversions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scour.functions.dates import free_text_date, strict_date
from scour.functions.durations import duration_minutes
from scour.functions.money import money_amount
from scour.functions.numbers import decimal_text, epoch_seconds_to_timestamp, integer_text, whole_number_text

from tests import brute

MONEY = [
    ("$21.5 million", 21500000.0, 21500000.0),
    ("$ 1.5 Billion", 1500000000.0, 1500000000.0),
    ("$12 millon", 12000000.0, 12000000.0),
    ("US$ 1,234,567", 1234567.0, 1234567.0),
    ("$7 million (US) $9 million", 7000000.0, 7000000.0),
    ("$10–15 million", 15000000.0, 15000000.0),
    ("$10-$15 million", 15000000.0, 15000000.0),
    ("$3 million (re-release)", 3000000.0, 3000000.0),
    ("$5 million (1990-91)", None, None),
    ("$20[1] million", None, 20000000.0),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234.0, 1234.0),
    ("$500", None, None),
    ("$1234567", None, None),
    ("£4 million", None, None),
    ("$8.2 million", 8.2 * 10 ** 6, 8.2 * 10 ** 6),
    ("$ 12 million", 12000000.0, 12000000.0),  # no-break spaces
    ("₹6 crore", None, None),
    ("$13.900.000", None, None),
    (None, None, None),
]


def test_money_golden(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MONEY], "t string")
    got = df.select(money_amount(F.col("t")).alias("b"), money_amount(F.col("t"), citations=True).alias("c")).collect()
    for (text, box, bud), row in zip(MONEY, got):
        assert row.b == box, (text, row.b, box)
        assert row.c == bud, (text, row.c, bud)
        assert box == brute.money(text) and bud == brute.money(text, citations=True), text


DATES = [
    ("July 14, 1996", dt.date(1996, 7, 14)), ("1996-07-14", dt.date(1996, 7, 14)),
    ("1996/07/14", dt.date(1996, 7, 14)), ("July 14, 1996 ( 1996-07-14 )", dt.date(1996, 7, 14)),
    ("July 1996", dt.date(1996, 7, 1)), ("14 July 1996", dt.date(1996, 7, 1)),
    ("1996", dt.date(1996, 1, 1)), ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)), ("july 14, 1996", dt.date(1996, 1, 1)),
    ("February 31, 1996", None), ("1990-13-14", None), ("TBA", None), (None, None),
    ("July 14, 1996", dt.date(1996, 7, 14)),
]


def test_dates_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = df.select(free_text_date(F.col("t")).alias("d")).collect()
    for (text, want), row in zip(DATES, got):
        assert row.d == want, (text, row.d, want)
        assert brute.release_date(text) == want, text


DURATIONS = [
    ("102 minutes", 102.0), ("102 min (cut) 110 min", 102.0), ("1 hour 30 minutes", 90.0), ("1h 30m", 90.0),
    ("1 hr 30 min", 90.0), ("2 hours", 120.0), ("1 hour, 30 minutes", 60.0), ("90–100 minutes", 100.0),
    ("1.5 hours", 300.0), ("95 Minutes", 0.0), ("unknown", 0.0),
]


def test_durations_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in DURATIONS] + [(None,)], "t string")
    got = df.select(duration_minutes(F.col("t").isNotNull(), F.col("t")).alias("m")).collect()
    for (text, want), row in zip(DURATIONS, got):
        assert row.m == want, (text, row.m, want)
        assert brute.minutes(True, text) == want
    assert got[-1].m is None


@pytest.mark.parametrize("text", [" 12 ", "1,200", "12.5", "1e3", "427.0", "", "unknown", "n/a", "NaN",
                                  "Infinity", "0x10", "12d", "-3", " 7 ", "99999999999999999999"])
def test_number_conversions(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        integer_text(F.col("t")).alias("i"), decimal_text(F.col("t")).alias("d"),
        whole_number_text(F.col("t")).alias("w")).collect()[0]
    assert row.i == brute.integer_text(text)
    assert row.d == brute.decimal_text(text)
    assert row.w == brute.whole_text(text)


@pytest.mark.parametrize("text", ["1990-02-30", "1990-02-03", " 1990-02-03 ", "1990-2-3", "19900203", "0000-01-01"])
def test_strict_date(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(strict_date(F.col("t")).alias("d")).collect()[0]
    assert row.d == brute.iso_date(text)


def test_epoch_seconds_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(86400,), (None,)], "s bigint").select(
            epoch_seconds_to_timestamp(F.col("s")).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0].t == dt.datetime(1970, 1, 2, 0, 0) and row[1].t is None
