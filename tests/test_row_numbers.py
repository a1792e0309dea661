"""Row numbers and small departures that show only on larger tables, odd paths or odd numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scour.functions.numbers import whole_number_text
from scour.operators.combine import pivot_counts
from scour.operators.tables import with_file_ordinal, with_global_ordinal, with_group_rank, with_row_index
from scour.plans.ratings import first_ratings
from scour.sources.records import parse_record


def test_every_number_occurs_once(spark):
    df = spark.range(400_000).select((F.rand(3) * 1e6).cast("long").alias("k"), F.col("id").alias("other"))
    for numbered in (with_row_index(df, "i"), with_global_ordinal(df, ["k"], "i", partitions=37)):
        n, low, high = numbered.agg(F.count_distinct("i"), F.min("i"), F.max("i")).first()
        assert (n, low, high) == (400_000, 0, 399_999)
    firsts = numbered.where("i < 1000").orderBy("i").select("k").collect()
    assert firsts == sorted(firsts)


def test_a_huge_file_is_numbered_in_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4500, "a").otherwise("b").alias("file"), (F.col("id") * 3 % 20_011).alias("position"))
    want = {(r.file, r.position): i for i, r in enumerate(sorted(rows.collect()))}
    for start, stop in ((None, None), (0, 3), (2998, 3005), (4495, 4510), (4999, 9999)):
        part = with_file_ordinal(rows, "file", "position", "n", start, stop, range_rows=100)
        got = {(r.file, r.position): r.n for r in part.collect()}
        assert got == {k: n for k, n in want.items() if (start is None or n >= start) and (stop is None or n < stop)}


def test_ranks_of_few_groups_need_no_shuffle_by_group(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    ranked = with_group_rank(rows, ["g"], ["v"])
    assert {(r.g, r.v): r["rank"] for r in ranked.collect()} == {(i % 3, i): i // 3 + 1 for i in range(1000)}
    assert "hashpartitioning(g" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_first_ratings_in_a_folder_with_a_space(spark, scratch):
    rows = spark.range(10).selectExpr("id AS userId", "id AS movieId", "1.5D AS rating", "id AS timestamp")
    rows.coalesce(1).write.parquet(f"{scratch}/a b/user_ratings.parquet")
    assert first_ratings(spark, f"{scratch}/a b").count() == 10


def test_more_than_ten_thousand_pivot_values(spark):
    df = spark.range(10_050).selectExpr("id % 2 AS a", "id AS b", "1 AS c")
    assert len(pivot_counts(df, "a", "b", "c").columns) == 10_051


def test_whole_numbers_with_exponents(spark):
    texts = ["1e-10", "1.5e1", "1.5e0", "100e-2", "105e-1", "1e3", "1.20e1", "0e-5"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number_text(F.col("t"))).collect()
    assert [r[0] for r in got] == [None, 15, None, 1, None, 1000, 12, 0]


def test_blank_record_text_fails(spark):
    with pytest.raises(Exception, match="record text is empty"):
        spark.createDataFrame([(" ",)], "t string").select(parse_record(F.col("t")).alias("r")).collect()
