"""Free-text running times to minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions import patterns as P
from scour.functions.numbers import ascii_digits


def _group(text: Column, i: int) -> Column:
    g = ascii_digits(F.nullif(F.regexp_extract(text, P.DURATION, i), F.lit(""))).try_cast("double")
    return F.coalesce(g, F.lit(0.0))


def text_to_minutes(text: Column) -> Column:
    """Minutes in a running-time text: '1 hr 30 min' is 90, '102 min' is 102.

    Matching is case-sensitive; a text without a match, or no text, gives 0.
    """
    hours, minutes, only_minutes = _group(text, 1), _group(text, 2), _group(text, 3)
    return F.when(only_minutes != 0, only_minutes).otherwise(hours * 60 + minutes)


def duration_minutes(raw_present: Column, text: Column) -> Column:
    """Minutes for a field that may be absent: NULL when ``raw_present`` is false,
    otherwise :func:`text_to_minutes` of ``text`` (0 when unreadable)."""
    return F.when(raw_present, F.when(text.isNull(), F.lit(0.0)).otherwise(text_to_minutes(text)))
