"""Entries of exported Python literals, such as ``[{'id': 18, 'name': 'Drama'}]``."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

#: Keys that hold the code of an entry: of genres, companies and collections, of countries, and of languages.
CODE_KEYS = ("id", "iso_3166_1", "iso_639_1")


def _storable(text: str) -> str:
    """Half of a surrogate pair, which no table can hold, becomes U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read(text: str | None) -> object:
    """The value of a literal, as Python's own reader has it, so quotes and escapes mean what the exporting program meant."""
    try:
        return ast.literal_eval(text or "")
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None


def literal_names(text: str | None) -> list[str]:
    """The distinct ``name`` texts of a list of dictionaries; none if the text is no such list."""
    items = _read(text)
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return []
    names = dict.fromkeys(item["name"] for item in items if isinstance(item.get("name"), str))
    return [_storable(name) for name in names]


def literal_entries(text: str | None) -> list[dict[str, str | None]]:
    """The distinct ``code`` and ``name`` of a dictionary, or of each one in a list; none if the text is neither.

    An integer code becomes its digits. A missing key, None and a value of any other kind
    give None, and an entry with neither code nor name is left out.
    """
    items = _read(text)
    items = [items] if isinstance(items, dict) else items
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return []
    found = {}
    for item in items:
        codes = (item.get(key) for key in CODE_KEYS)
        code = next((_storable(str(c)) for c in codes if isinstance(c, (int, str)) and not isinstance(c, bool)), None)
        name = _storable(item["name"]) if isinstance(item.get("name"), str) else None
        if code is not None or name is not None:
            found[code, name] = {"code": code, "name": name}
    return list(found.values())


@F.pandas_udf(ArrayType(StringType()))
def names_in_literal(texts: pd.Series) -> pd.Series:
    """:func:`literal_names` of a column; the export's literals have no counterpart among Spark's parsers."""
    return texts.map(literal_names)


@F.pandas_udf(ArrayType(StructType().add("code", "string").add("name", "string")))
def entries_in_literal(texts: pd.Series) -> pd.Series:
    """:func:`literal_entries` of a column."""
    return texts.map(literal_entries)
