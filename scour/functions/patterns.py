"""Regular expressions shared by the text normalisers.

Patterns are written for Java's regex engine but keep the meaning they have in
Python's ``re`` on ``str`` input, which is how the free-text rules are
specified:

* Python's ``\\s`` also matches Unicode white space such as the no-break space;
  Java's does not, so ``WS`` spells the Python class out.
* Python's ``.`` stops only at ``\\n``; Java's also stops at ``\\r`` and other line
  ends unless ``(?d)`` (UNIX_LINES) is on, so every pattern that uses ``.`` sets it.
* Python's ``\\d`` matches digits of any script, spelled ``\\p{Nd}`` here; conversions
  turn them into ASCII digits first.
* Case-insensitive patterns use ``(?iu)`` so case folding is Unicode-aware.
"""

# Python's str white space: \t \n \v \f \r, \x1c-\x1f, space, \x85, no-break
# space, ogham space, the U+2000 block spaces, line/paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# IMDb title id: lower-case "tt" and exactly seven digits (an eighth is not taken).
IMDB_ID = "tt[0-9]{7}"

# A money range such as "$10–15 million": the greedy span from the first "$" to
# the last dash on the line that is not followed by a lower-case letter.
MONEY_RANGE = "(?d)\\$.*[-—–](?![a-z])"

# Citation markers such as "[3]" and the white space after them.
CITATION = "\\[\\p{Nd}+\\]" + WS + "*"

# "$123.4 million" / "$1 billion", also the misspellings "millon" / "billon".
MONEY_WORD = "\\$" + WS + "*\\p{Nd}+\\.?\\p{Nd}*" + WS + "*[mb]illi?on"
# "$123,456,789" or "$123.456.789", unless a scale word follows.
MONEY_DIGITS = "\\$" + WS + "*\\p{Nd}{1,3}(?:[,.]\\p{Nd}{3})+(?!" + WS + "[mb]illion)"
# Leftmost amount of either form, the word form preferred at one start.
MONEY_TOKEN = "(?iu)(" + MONEY_WORD + "|" + MONEY_DIGITS + ")"
MONEY_MILLION = "(?iu)^\\$" + WS + "*\\p{Nd}+\\.?\\p{Nd}*" + WS + "*milli?on"
MONEY_BILLION = "(?iu)^\\$" + WS + "*\\p{Nd}+\\.?\\p{Nd}*" + WS + "*billi?on"
MONEY_GROUPED = "(?iu)^" + MONEY_DIGITS

# The twelve English month names, January first.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTHS) + ")"
# Release-date shapes, tried in this order at each position:
#   "July 14, 1996" (day 10-39), "1996-07-14" (any separators), "July 1996", "1996".
DATE_MONTH_DAY_YEAR = _MONTH + WS + "[123]\\p{Nd}," + WS + "\\p{Nd}{4}"
DATE_NUMERIC = "\\p{Nd}{4}.[01]\\p{Nd}.[123]\\p{Nd}"
DATE_MONTH_YEAR = _MONTH + WS + "\\p{Nd}{4}"
DATE_YEAR = "\\p{Nd}{4}"
DATE_TOKEN = "(?d)(" + "|".join([DATE_MONTH_DAY_YEAR, DATE_NUMERIC, DATE_MONTH_YEAR, DATE_YEAR]) + ")"

# Running time: "1 hr 30 min" (groups 1 and 2) or "102 min" (group 3).
DURATION = "(\\p{Nd}+)" + WS + "*ho?u?r?s?" + WS + "*(\\p{Nd}*)|(\\p{Nd}+)" + WS + "*m"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
INTEGER_TEXT = "^[+-]?[0-9]+$"
