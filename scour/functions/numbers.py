"""Lenient conversions of exported text to numbers, flags and timestamps.

Every conversion yields NULL for text it cannot read instead of failing, so a
bad cell never stops a job; the caller counts such cells separately.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions import patterns as P


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, "^" + P.WS + "+|" + P.WS + "+$", "")


@lru_cache(maxsize=1)
def _other_digits() -> str:
    """Every decimal digit beyond ASCII."""
    return "".join(c for c in map(chr, range(0x80, 0x110000)) if c.isdecimal())


def ascii_digits(text: Column) -> Column:
    """Digits of any script as the ASCII digits of equal value; other characters stay."""
    others = _other_digits()
    plain = "".join(str(int(c)) for c in others)
    return F.when(text.rlike(r"[\p{Nd}&&[^0-9]]"), F.translate(text, others, plain)).otherwise(text)


def integer_text(text: Column) -> Column:
    """Integer text to BIGINT; anything else (fractions, separators, words) is NULL."""
    t = trim_ws(text)
    return F.when(t.rlike(P.INTEGER_TEXT), t.try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """Decimal text, exponent allowed, to DOUBLE; never NaN or infinity."""
    plain = F.when(text.rlike(r"^[0-9]{1,18}(\.[0-9]+)?\z"), text.try_cast("double"))  # most texts, and much faster
    t = trim_ws(text)
    d = F.when(t.rlike(P.DECIMAL_TEXT), t.try_cast("double"))
    return F.coalesce(plain, F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d))


def whole_number_text(text: Column) -> Column:
    """Decimal text of a whole number ('427.0') to BIGINT; a fraction gives NULL.

    Without an exponent the text itself decides (only zeros may follow the
    point), so no rounding can turn a fraction into a whole number.
    """
    plain = F.when(text.rlike(r"^[0-9]{1,18}(\.0*)?\z"), F.substring_index(text, ".", 1).try_cast("bigint"))  # most texts, and much faster
    t = trim_ws(text)
    exact = F.when(t.rlike("^[+-]?[0-9]+(\\.0*)?$"), F.regexp_replace(t, "\\.0*$", "").try_cast("bigint"))
    zero = F.when(t.rlike("^[+-]?(0+\\.?0*|\\.0+)([eE][+-]?[0-9]+)?$"), F.lit(0).cast("bigint"))
    # With an exponent: whole if it moves the point past the last digit that is not 0.
    digits = F.regexp_replace(t, "[eE].*$", "")
    places = F.length(F.regexp_extract(digits, "\\.([0-9]*?)0*$", 1))
    zeros = F.when(places > 0, 0).otherwise(F.length(F.regexp_extract(F.regexp_replace(digits, "\\..*$", ""), "(0*)$", 1)))
    whole = F.regexp_extract(t, "[eE]([+-]?[0-9]+)$", 1).try_cast("int") >= places - zeros
    return F.coalesce(plain, exact, zero, F.when(t.rlike("[eE]") & t.rlike(P.DECIMAL_TEXT) & whole, t.try_cast("decimal(38,0)").try_cast("bigint")))


def extract_groups(text: Column, pattern: str, groups: int) -> list[Column]:
    """One column per capture group of the leftmost match; a group that is empty or absent is NULL."""
    return [F.nullif(F.regexp_extract(text, pattern, i), F.lit("")) for i in range(1, groups + 1)]


def strict(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, but fail the job when a present ``raw`` value does not convert."""
    bad = raw.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), raw.cast("string")))).otherwise(parsed)


def flag_equals(text: Column, value: str = "True") -> Column:
    """True exactly when the text equals ``value``; NULL and anything else are false."""
    return text.eqNullSafe(F.lit(value))


# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Unix seconds to a zone-less UTC wall-clock TIMESTAMP_NTZ, whatever the session zone.

    Seconds outside the representable range give NULL.
    """
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("SECOND", seconds, epoch))
