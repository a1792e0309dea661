"""Joining and reshaping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.operators.tables import quoted


def join_with_suffixes(left: DataFrame, right: DataFrame, on: str, suffixes=("_x", "_y"),
                       how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Equi-join on ``on``; other names present on both sides get the two suffixes.

    NULL keys match nothing unless ``null_safe``. The join strategy is left to
    Spark: AQE broadcasts a side that proves small at run time and otherwise
    shuffles both sides on the key, splitting skewed key partitions.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lren = {c: c + suffixes[0] for c in clash}
    rren = {c: c + suffixes[1] for c in clash}
    l = left.withColumnsRenamed(lren)
    r = right.withColumnsRenamed(rren).withColumnRenamed(on, "_rkey")
    cond = l[on].eqNullSafe(r["_rkey"]) if null_safe else l[on] == r["_rkey"]
    return l.join(r, cond, how).drop("_rkey")


def left_join_on_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join of ``left_key`` to ``right_key``; the right key is not output."""
    r = right.withColumnRenamed(right_key, "_rkey")
    return left.join(r, left[left_key] == r["_rkey"], "left").drop("_rkey")


def group_count(df: DataFrame, keys: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Count non-null ``counted`` per group of ``keys``; rows with a NULL key are left out.

    Counts are combined inside each task before the shuffle, so a hot key
    costs one partial row per task.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(counted).alias(name))


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a column that becomes a set of output columns."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_counts(df: DataFrame, index: str, pivot: str, value: str, values: Sequence | None = None,
                 prefix: str = "") -> DataFrame:
    """One row per ``index`` and one column per ``pivot`` value holding the summed ``value``.

    Column names are ``prefix`` plus the value's text ('rating_' and 4.0 give
    'rating_4.0'). ``values`` defaults to the observed values, ascending.
    """
    vals = list(values) if values is not None else distinct_values(df, pivot)
    wide = df.groupBy(index).pivot(pivot, vals).agg(F.sum(value))
    return wide.toDF(index, *[prefix + str(v) for v in vals])


def value_columns(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(0)) for c in cols})
