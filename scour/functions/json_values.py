"""Helpers for JSON values held as Spark ``VARIANT``.

Records are parsed into ``MAP<STRING, VARIANT>`` so that a key that is present
with a JSON ``null`` stays distinguishable from an absent key, and so that a
field may hold a string in one record and a list in the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING, LIST, NUMBER, NULL, OBJECT, BOOLEAN = "string", "list", "number", "null", "object", "boolean"


def kind(v: Column) -> Column:
    """JSON kind of a variant: string, list, number, null, object or boolean.

    SQL ``NULL`` (an absent key) gives SQL ``NULL``; a JSON null gives 'null'.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit(STRING))
        .when(s.startswith("ARRAY"), F.lit(LIST))
        .when(s == "VOID", F.lit(NULL))
        .when(s.startswith("OBJECT"), F.lit(OBJECT))
        .when(s == "BOOLEAN", F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )


def is_json_null(v: Column) -> Column:
    """True for a JSON null, false for any other value, NULL when absent."""
    return F.is_variant_null(v)


def missing(v: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_not_string(v: Column) -> Column:
    """True for any present value that is not a JSON string (lists, numbers, objects, null)."""
    return F.when(v.isNotNull(), F.schema_of_variant(v) != "STRING")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_json_text(v: Column) -> Column:
    """The value rendered as compact JSON text; JSON null renders as ``null``."""
    return F.to_json(v)


def _string_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def is_string_list(v: Column) -> Column:
    """True when the value is a JSON array whose elements are all strings."""
    arr = _string_list(v)
    return arr.isNotNull() & F.forall(arr, lambda e: F.schema_of_variant(e) == "STRING")


def flatten_text(v: Column) -> Column:
    """Plain text of a value: a string as it is, a list of strings joined by one space.

    Numbers, objects, booleans, JSON null and lists holding anything but strings
    give NULL, so they never match a text pattern downstream.
    """
    return (
        F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .when(is_string_list(v), F.array_join(F.try_variant_get(v, "$", "array<string>"), " "))
    )


def as_string_array(v: Column) -> Column:
    """Array form of a value: a string as a one-element array, a list as its elements.

    List elements that are strings are kept as they are and other elements as
    their JSON text (a JSON null element stays NULL). Any other non-null value
    becomes a one-element array of its JSON text; absent or JSON null gives NULL.
    """
    arr = _string_list(v)
    elems = F.transform(
        arr,
        lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))
        .when(~F.is_variant_null(e), F.to_json(e)),
    )
    return (
        F.when(missing(v), F.lit(None).cast("array<string>"))
        .when(F.schema_of_variant(v) == "STRING", F.array(F.try_variant_get(v, "$", "string")))
        .when(arr.isNotNull(), elems)
        .otherwise(F.array(F.to_json(v)))
    )
