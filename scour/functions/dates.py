"""Free-text and strict dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions import patterns as P
from scour.functions.numbers import ascii_digits


def _month_number(name: Column) -> Column:
    """'July' -> '07'; NULL for anything that is not a full English month name."""
    out = None
    for i, month in enumerate(P.MONTHS, start=1):
        out = (F.when if out is None else out.when)(name == F.lit(month), F.lit(f"{i:02d}"))
    return out


def date_token(text: Column) -> Column:
    """Leftmost release-date shape in the text, or NULL."""
    return F.nullif(F.regexp_extract(text, P.DATE_TOKEN, 1), F.lit(""))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    iso = F.concat_ws("-", y, m, d)
    return F.when(y != "0000", F.try_to_date(iso, "yyyy-MM-dd"))


def token_to_date(token: Column) -> Column:
    """Calendar date of a token: month-day-year and numeric shapes give that day,
    month-year the first of the month, a bare year 1 January; impossible dates NULL."""
    token = ascii_digits(token)
    starts_alpha = token.rlike("^[A-Za-z]")
    month = _month_number(F.regexp_extract(token, "^([A-Za-z]+)", 1))
    year_last = F.substring(token, -4, 4)
    return (
        F.when(token.isNull(), F.lit(None).cast("date"))
        .when(starts_alpha & token.contains(","),
              _ymd(year_last, month, F.regexp_extract(token, "([0-9]{2}),", 1)))
        .when(starts_alpha, _ymd(year_last, month, F.lit("01")))
        .when(F.length(token) == 4, _ymd(token, F.lit("01"), F.lit("01")))
        .otherwise(_ymd(F.substring(token, 1, 4), F.substring(token, 6, 2), F.substring(token, 9, 2)))
    )


def free_text_date(text: Column) -> Column:
    """Free-text release date to a DATE; each value is read on its own."""
    return token_to_date(date_token(text))


def strict_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in one fixed format to a DATE, surrounding white space ignored; else NULL."""
    t = F.regexp_replace(text, "^" + P.WS + "+|" + P.WS + "+$", "")
    return F.when(~t.startswith("0000"), F.try_to_date(t, fmt))
