"""File readers: exact round trips through the formats the load receives."""

from __future__ import annotations

import json
import os
import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from scour.sources.records import read_json_array_files
from scour.sources.tables import CSV_NULL_TOKENS, METADATA_COLUMNS, read_metadata_csv, read_ratings_csv

from tests.helpers import assert_same_rows


@contextmanager
def small_splits(spark, size=20_000):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_json_array_files_round_trip(spark, sf001, scratch):
    rows = pq.read_table(f"{sf001}/wiki_records.parquet").to_pylist()
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    by_file = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["position"])):
        by_file.setdefault(r["source_file"], []).append(json.loads(r["record"]))
    for name, objs in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(objs, fh, ensure_ascii=False, indent=1)
    with small_splits(spark):  # so that many tasks read each file, and records lie across splits
        got = read_json_array_files(spark, folder).collect()
    assert len(got) == len(rows)
    want = {(r["source_file"], r["position"]): json.loads(r["record"]) for r in rows}
    for r in got:
        assert json.loads(r.record) == want[(r.source_file, r.position)]


def test_metadata_csv_round_trip(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/film_metadata.parquet")
    path = os.path.join(scratch, "meta_csv")
    (src.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    with small_splits(spark):
        got = read_metadata_csv(spark, path).collect()
    tokens = set(CSV_NULL_TOKENS)
    want = [{c: (None if r[c] in tokens else r[c]) for c in METADATA_COLUMNS}
            for r in src.collect()]
    assert_same_rows(got, want, list(METADATA_COLUMNS))


def test_ratings_csv_round_trip(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/user_ratings.parquet")
    path = os.path.join(scratch, "ratings_csv")
    src.write.option("header", True).csv(path)
    got = read_ratings_csv(spark, path)
    assert dict(got.dtypes) == {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}
    cols = ["userId", "movieId", "rating", "timestamp"]
    assert_same_rows(got.collect(), src.collect(), cols)
    assert got.filter(F.col("rating").isNull()).count() == src.filter(F.col("rating").isNull()).count()


def test_first_rows_of_a_csv_export(spark, sf001, scratch):
    import csv
    import glob

    from scour.sources.tables import first_rows

    path = os.path.join(scratch, "ratings_csv_order")
    spark.read.parquet(f"{sf001}/user_ratings.parquet").repartition(3).write.option("header", True).csv(path)
    stored = []
    for p in sorted(glob.glob(f"{path}/*.csv")):
        with open(p, newline="") as fh:
            stored += list(csv.DictReader(fh))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = first_rows(read_ratings_csv(spark, path, with_order=True), 2500).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.ordinal for r in got] == list(range(2500))
    for r, s in zip(sorted(got, key=lambda r: r.ordinal), stored[:2500]):
        assert (r.userId, r.movieId, r.timestamp) == (int(s["userId"]), int(s["movieId"]), int(s["timestamp"]))


def test_json_lines_round_trip_with_split_files(spark, sf001, scratch):
    from scour.sources.records import read_json_lines

    rows = pq.read_table(f"{sf001}/wiki_records.parquet").to_pylist()
    folder = os.path.join(scratch, "jsonl")
    os.makedirs(folder)
    by_file = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["position"])):
        by_file.setdefault(r["source_file"], []).append(r["record"])
    for i, (name, recs) in enumerate(by_file.items()):
        # the same records written twice under two names, so splits of two files share tasks
        for copy in ("a", "b"):
            with open(os.path.join(folder, f"{copy}_{name}"), "w", encoding="utf-8") as fh:
                fh.write("\n".join(recs) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_json_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 2 * len(rows)
    want = {(copy + "_" + r["source_file"], r["position"]): r["record"] for r in rows for copy in ("a", "b")}
    for r in got:
        assert want[(r.source_file, r.position)] == r.record


def test_one_large_array_of_nested_objects(spark, scratch):
    pick = random.Random(8)
    bits = ["}", "{", "]", "[", '"', "\\", ",", ":", "\n", "a", " ", "é", "},{", '\\"']

    def value(depth):
        kind = pick.randint(0, 5 if depth else 1)
        if kind < 3:
            return "".join(pick.choices(bits, k=pick.randint(0, 8)))
        return [value(depth - 1) for _ in range(pick.randint(0, 3))] if kind == 3 else {"".join(pick.choices(bits, k=3)): value(depth - 1) for _ in range(pick.randint(0, 3))}

    want = [{"v": value(3), "e": {}} if i % 5 else {} for i in range(3000)]
    for name, layout in {"line": {}, "indented": {"indent": 2}, "plain": {"ensure_ascii": False}, "tight": {"separators": (",", ":")}}.items():
        path = f"{scratch}/{name}"
        os.makedirs(path)
        with open(f"{path}/one.json", "w", encoding="utf-8") as file:
            json.dump(want, file, **layout)
        with small_splits(spark, 5_000):
            got = {(r.source_file, r.position): json.loads(r.record) for r in read_json_array_files(spark, path).collect()}
        assert got == {("one.json", i): record for i, record in enumerate(want)}


@pytest.mark.parametrize("text", ["[null]", '[null, {"a": 1}]', '[{"a": 1}, null]', '[{"a": 1}, 5, {"a": 2}]', "[[{}]]", '[{"a": 1}', '[{"a": 1}] {"b": 1}', '[{"a": "}]', "{}"])
def test_arrays_of_anything_but_objects_are_refused(spark, scratch, text):
    with open(f"{scratch}/f.json", "w") as file:
        file.write(text)
    with pytest.raises(ValueError, match="not a JSON array of objects"):
        read_json_array_files(spark, scratch)


def test_json_lines_of_many_files_keep_their_names_and_have_no_gaps(spark, scratch):
    from scour.sources.records import read_json_lines

    for i in range(20):
        os.makedirs(f"{scratch}/named/source_file=films (%d).json" % i)
        os.makedirs(f"{scratch}/plain/{i}")
        for path in (f"{scratch}/named/source_file=films ({i}).json/part.txt", f"{scratch}/plain/{i}/part.txt"):
            with open(path, "w") as file:
                file.write("\n".join(['{"a": 0}', "", '{"a": 1}', "  ", '{"a": 2}', ""]))
    for folder, name in (("named", "films ({}).json"), ("plain/*", "{}/part.txt")):
        got = {(r.source_file, r.position): r.record for r in read_json_lines(spark, f"{scratch}/{folder}").collect()}
        assert got == {(name.format(i), n): '{"a": %d}' % n for i in range(20) for n in range(3)}
