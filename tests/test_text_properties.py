"""Random texts: the Spark conversions agree with the plain-Python rules.

The texts are made up for the test from fragments that the money, date and
duration patterns care about, including no-break spaces and line breaks.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scour.functions.dates import free_text_date
from scour.functions.durations import duration_minutes
from scour.functions.money import money_amount
from scour.functions.numbers import decimal_text, integer_text, whole_number_text

from tests import brute

FRAGMENTS = ["$", "US$", "$ ", "$ ", "1", "12", "123", "1,234", "1.234", ",567", ".5", "0", "99",
             " million", " Million", "million", " billion", " millon", " billon", "–", "-", "—", " (", ")",
             "[1]", "[23] ", " ", " ", "\n", "est.", "re-release", "£", "€5", " to ", "1990-91",
             "July", "February", " 14, ", " 4, ", "1996", "2005-07-14", "1996/07/04", "14 July 1996", ",",
             " hour", " hours", "h", " min", "m", " minutes", "hr", "2", "30", "90", " Minutes", "TBA", "e3", "+", "١٢", "٣", "१९९६", "𝟗"]


def texts(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(1, 8))) for _ in range(n)]


def test_free_text_conversions_match_python(spark):
    sample = texts(3000, 7)
    df = spark.createDataFrame([(t,) for t in sample], "t string")
    got = df.select(
        "t", money_amount(F.col("t")).alias("box"), money_amount(F.col("t"), citations=True).alias("budget"),
        free_text_date(F.col("t")).alias("date"), duration_minutes(F.lit(True), F.col("t")).alias("minutes"),
    ).collect()
    for r in got:
        assert r.box == brute.money(r.t), repr(r.t)
        assert r.budget == brute.money(r.t, citations=True), repr(r.t)
        assert r.date == brute.release_date(r.t), repr(r.t)
        assert r.minutes == brute.minutes(True, r.t), repr(r.t)


def test_number_conversions_match_python(spark):
    rnd = random.Random(11)
    parts = ["1", "0", "42", ".", "5", "e", "E", "+", "-", " ", " ", ",", "x", "00", "9" * 19]
    sample = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in sample], "t string")
    got = df.select("t", integer_text(F.col("t")).alias("i"), decimal_text(F.col("t")).alias("d"),
                    whole_number_text(F.col("t")).alias("w")).collect()
    for r in got:
        assert r.i == brute.integer_text(r.t), repr(r.t)
        assert r.d == brute.decimal_text(r.t), repr(r.t)
        assert r.w == brute.whole_text(r.t), repr(r.t)
