"""Hypothesis properties of the order-sensitive operators on generated small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scour.operators import tables as T

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "tt1", "tt2"]))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["f0", "f1", "f2"]), st.integers(0, 50), st.integers(-3, 3)),
                min_size=0, max_size=40, unique_by=lambda r: (r[1], r[2]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "k string, f string, p bigint, v bigint"


@SETTINGS
@given(ROWS)
def test_dedupe_keeps_first_in_order_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    once = T.dedupe_keep_first(df, ["k"], ["f", "p"])
    want = {}
    for k, f, p, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want.setdefault(k, (k, f, p, v))
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == sorted(want.values(), key=repr)
    twice = T.dedupe_keep_first(once, ["k"], ["f", "p"])
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == got


@SETTINGS
@given(ROWS, st.integers(1, 6))
def test_global_ordinal_numbers_rows_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = T.with_global_ordinal(df, ["f", "p"], partitions=parts).collect()
    assert sorted(r.ordinal for r in got) == list(range(len(rows)))
    by_ordinal = [(r.f, r.p) for r in sorted(got, key=lambda r: r.ordinal)]
    assert by_ordinal == sorted((r[1], r[2]) for r in rows)


@SETTINGS
@given(ROWS)
def test_group_rank_counts_from_one_per_group(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = T.with_group_rank(df.fillna({"k": "-"}), ["k"], [F.col("v").desc(), F.col("f"), F.col("p")]).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append(r)
    for members in groups.values():
        ranked = sorted(members, key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(members) + 1))
        assert [(-r.v, r.f, r.p) for r in ranked] == sorted((-r.v, r.f, r.p) for r in members)


@SETTINGS
@given(ROWS)
def test_file_ordinal_and_slice(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    order = sorted((r[1], r[2]) for r in rows)
    got = T.slice_rows(df, "f", "p", 3, 9).collect()
    assert sorted((r.ordinal, r.f, r.p) for r in got) == [(i, *order[i]) for i in range(3, min(9, len(order)))]
