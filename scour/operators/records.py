"""Operators over parsed records (a ``MAP<STRING, VARIANT>`` column).

Key tests are about presence: a key holding JSON null is present. Names match
exactly, case and spaces included.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions import json_values as J
from scour.operators.tables import with_global_ordinal


def has_key(record: Column, key: str) -> Column:
    return F.map_contains_key(record, F.lit(key))


def has_keys(record: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
             none_of: Sequence[str] = ()) -> Column:
    """Key test on a parsed record (map column); see :func:`keys_match`."""
    return keys_match(F.map_keys(record), any_of, all_of, none_of)


def keys_match(keys: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
               none_of: Sequence[str] = ()) -> Column:
    """True when ``keys`` hold one of ``any_of``, all of ``all_of`` and none of ``none_of``.

    ``keys`` is an array of key names, from ``map_keys`` of a parsed record or
    ``json_object_keys`` of its text. They are folded into one bit mask in a
    single pass, so the test mentions the record once. That matters because
    Catalyst pushes filters below the projection that parses the record and
    copies the parse into every mention.
    """
    groups = ([list(any_of)] if any_of else []) + [[k] for k in all_of]
    bits = {}
    for i, group in enumerate(groups):
        for k in group:
            bits[k] = bits.get(k, 0) | (1 << i)
    for k in none_of:
        bits[k] = bits.get(k, 0) | (1 << len(groups))
    if not bits:
        return F.lit(True)

    def bit(k):
        out = None
        for key, b in bits.items():
            out = (F.when if out is None else out.when)(k == F.lit(key), F.lit(b))
        return out.otherwise(F.lit(0))

    mask = F.aggregate(keys, F.lit(0), lambda acc, k: acc.bitwiseOR(bit(k)))
    full = (1 << len(groups)) - 1
    forbid = (1 << len(groups)) if none_of else 0
    return F.coalesce(mask, F.lit(0)).bitwiseAND(F.lit(full | forbid)) == F.lit(full)


def filter_has_keys(df: DataFrame, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                    column: str = "record") -> DataFrame:
    """Keep records holding at least one of ``any_of`` and every key of ``all_of``."""
    return df.filter(has_keys(F.col(column), any_of=any_of, all_of=all_of))


def filter_lacks_keys(df: DataFrame, keys: Sequence[str], column: str = "record") -> DataFrame:
    """Drop records holding any of ``keys``, whatever their value."""
    return df.filter(has_keys(F.col(column), none_of=keys))


def _key_in(k: Column, keys: Iterable[str]) -> Column:
    keys = list(keys)
    return k.isin(*[F.lit(x) for x in keys]) if keys else F.lit(False)


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], into: str, column: str = "record") -> DataFrame:
    """Move ``keys`` out of the record into a separate map column ``into``.

    ``into`` is NULL rather than empty when the record held none of them.
    """
    rec = F.col(column)
    moved = F.map_filter(rec, lambda k, v: _key_in(k, keys))
    return df.withColumns({
        into: F.when(F.size(moved) > 0, moved),
        column: F.map_filter(rec, lambda k, v: ~_key_in(k, keys)),
    })


def first_present(record: Column, keys: Sequence[str]) -> Column:
    """Value of the first key of ``keys`` the record holds (a JSON null wins too)."""
    out = None
    for k in keys:
        out = (F.when if out is None else out.when)(has_key(record, k), record[k])
    return out if out is not None else F.lit(None)


def any_present(record: Column, keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | has_key(record, k)
    return cond


def merged_aliases(record: Column, rules: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """One column per target: the value of its highest-priority present key."""
    return {target: first_present(record, keys) for target, keys in rules.items()}


def merge_key_aliases(df: DataFrame, rules: Mapping[str, Sequence[str]], column: str = "record") -> DataFrame:
    """Rewrite each record so every target holds its highest-priority present alias.

    ``rules`` maps a target key to its keys in priority order, highest first; the
    target's own key may appear in the list. All listed keys leave the record,
    and the target is added when any of them was present, even with JSON null.
    A target with no key present stays absent.
    """
    rec = F.col(column)
    listed = {k for keys in rules.values() for k in keys} | set(rules)
    entries = [
        F.when(any_present(rec, keys), F.struct(F.lit(t).alias("key"), first_present(rec, keys).alias("value")))
        for t, keys in rules.items()
    ]
    merged = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    rest = F.map_filter(rec, lambda k, v: ~_key_in(k, listed))
    return df.withColumn(column, F.map_concat(rest, merged))


def fold_into_object(df: DataFrame, keys: Sequence[str], key: str, column: str = "record") -> DataFrame:
    """Move ``keys`` into one nested JSON object stored under ``key``, if any was present."""
    rec = F.col(column)
    moved = F.map_filter(rec, lambda k, v: _key_in(k, keys))
    rest = F.map_filter(rec, lambda k, v: ~_key_in(k, keys))
    nested = F.map_from_arrays(F.array(F.lit(key)), F.array(F.to_variant_object(moved)))
    return df.withColumn(column, F.when(F.size(moved) > 0, F.map_concat(rest, nested)).otherwise(rest))


def key_entries(df: DataFrame, column: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (record, key): ``keep`` columns plus ``key`` and ``value``."""
    # explode_outer: a plain explode makes Catalyst infer a size filter on the
    # map that it pushes below, and evaluates, ahead of the projection building it.
    entries = df.select(*keep, F.explode_outer(F.col(column)).alias("key", "value"))
    return entries.filter(F.col("key").isNotNull())


def key_inventory(df: DataFrame, column: str = "record") -> DataFrame:
    """Per distinct key: records holding it, those holding JSON null, and its rank by name."""
    inv = key_entries(df, column).groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
    )
    return with_key_rank(inv)


def with_key_rank(inv: DataFrame, key: str = "key") -> DataFrame:
    """Add ``rank``: the 1-based place of ``key`` in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    ranked = with_global_ordinal(inv, [F.col(key)], name="rank", start=1)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def value_kinds(df: DataFrame, column: str = "record") -> DataFrame:
    """Per key: how many values are strings, lists, numbers, nulls or other kinds."""
    k = J.kind(F.col("value"))
    prof = key_entries(df, column).groupBy("key").agg(
        F.count_if(k == J.STRING).alias("strings"),
        F.count_if(k == J.LIST).alias("lists"),
        F.count_if(k == J.NUMBER).alias("numbers"),
        F.count_if(k == J.NULL).alias("nulls"),
        F.count_if(k.isin(J.OBJECT, J.BOOLEAN)).alias("others"),
    )
    return prof.withColumn("non_strings", F.col("lists") + F.col("numbers") + F.col("others"))


def distinct_keys(df: DataFrame, column: str = "record") -> list[str]:
    """The distinct keys of a record collection, sorted; they become output columns."""
    keys = df.select(F.explode(F.map_keys(F.col(column))).alias("k")).distinct()
    return sorted(r.k for r in keys.collect())


def column_names_for_keys(keys: Sequence[str]) -> dict[str, str]:
    """Column name per key, unique even when Spark compares names ignoring case.

    Keys are taken in code-point order; a key whose lower-case form was already
    used gets a ' (2)', ' (3)' ... suffix.
    """
    used: dict[str, int] = {}
    names: dict[str, str] = {}
    for k in sorted(keys):
        low = k.lower()
        n = used.get(low, 0) + 1
        used[low] = n
        names[k] = k if n == 1 else f"{k} ({n})"
    return names


def records_to_table(df: DataFrame, column: str = "record", keep: Sequence[str] = ("source_file", "position"),
                     as_json: bool = True) -> DataFrame:
    """One column per key seen in any record; absent keys are NULL.

    Values are JSON texts when ``as_json`` (a JSON null is the text 'null'),
    else variants. Column names stay unique under case-insensitive resolution.
    """
    names = column_names_for_keys(distinct_keys(df, column))
    rec = F.col(column)
    cols = []
    for k, name in names.items():
        v = rec[k]
        cols.append((F.to_json(v) if as_json else v).alias(name))
    return df.select(*keep, *cols)
