"""Free-text money to dollars.

A value such as ``"$21.5 million"``, ``"US$ 1,234,567"`` or ``"$10–15 million"``
is reduced to a double: ranges collapse to their upper bound, the leftmost
amount in a scale-word or grouped-digit form is taken, and other currencies,
bare numbers and unreadable amounts give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions import patterns as P
from scour.functions.numbers import ascii_digits


def collapse_range(text: Column) -> Column:
    """Replace the greedy span from the first '$' to the last qualifying dash with one '$'."""
    return F.regexp_replace(text, P.MONEY_RANGE, "\\$")


def strip_citations(text: Column) -> Column:
    """Delete citation markers such as '[3]' together with the white space after them."""
    return F.regexp_replace(text, P.CITATION, "")


def has_word_form(text: Column) -> Column:
    """Whether the text contains a '$... million/billion' amount anywhere (any case)."""
    return text.rlike("(?iu)" + P.MONEY_WORD)


def has_digit_form(text: Column) -> Column:
    """Whether the text contains a '$123,456,789'-style amount anywhere (any case)."""
    return text.rlike("(?iu)" + P.MONEY_DIGITS)


def money_token(text: Column) -> Column:
    """Leftmost amount in either accepted form, or NULL when there is none."""
    return F.nullif(F.regexp_extract(text, P.MONEY_TOKEN, 1), F.lit(""))


def token_to_dollars(token: Column) -> Column:
    """Read an extracted amount as dollars.

    Scale-word amounts lose '$', white space and letters and are multiplied by
    1e6 or 1e9; grouped-digit amounts lose '$' and commas but keep dots, so
    '$1.234' reads as 1.234 and '$1.234.567' does not read at all (NULL).
    """
    token = ascii_digits(token)
    scaled = (F.regexp_replace(token, "\\$|" + P.WS + "|[a-zA-Z]", "")).try_cast("double")
    grouped = F.regexp_replace(F.regexp_replace(token, "[$,]", ""), P.WS, "")
    plain = F.when(grouped.rlike(P.DECIMAL_TEXT), grouped.try_cast("double"))
    return (
        F.when(token.rlike(P.MONEY_MILLION), scaled * F.lit(1e6))
        .when(token.rlike(P.MONEY_BILLION), scaled * F.lit(1e9))
        .when(token.rlike(P.MONEY_GROUPED), plain)
    )


def prepare_money_text(text: Column, citations: bool = False) -> Column:
    """Range collapse, then (for budgets) citation removal: the text the token is taken from."""
    out = collapse_range(text)
    return strip_citations(out) if citations else out


def money_amount(text: Column, citations: bool = False) -> Column:
    """Free-text money to dollars; ``citations=True`` also removes '[n]' markers first."""
    return token_to_dollars(money_token(prepare_money_text(text, citations)))
