"""Metadata, ratings and merge audits checked against plain-Python versions."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from scour.plans import metadata as M
from scour.plans import movies as MV
from scour.plans import ratings as RT

from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def ratings(folder):
    return brute.rows(folder, "user_ratings")


def test_quarantine_partitions_the_table(spark, folder):
    meta = brute.rows(folder, "film_metadata")
    q = M.metadata_quarantine(spark, folder).collect()
    want = [r for r in meta if r["adult"] not in ("True", "False")]
    assert_same_rows(q, want, list(meta[0]))
    kept = M.clean_film_metadata(spark, folder).count()
    assert len(q) + kept + sum(1 for r in meta if r["adult"] == "True") == len(meta)


def test_conversion_failures(spark, folder):
    want = []
    for r in brute.rows(folder, "film_metadata"):
        if r["adult"] != "False":
            continue
        for c, f in brute.CONVERT.items():
            if r[c] is not None and f(r[c]) is None:
                want.append({"imdb_id": r["imdb_id"], "id": r["id"], "column_name": c, "raw_value": r[c]})
    assert_same_rows(M.conversion_failures(spark, folder).collect(), want,
                     ["imdb_id", "id", "column_name", "raw_value"])


def test_null_profile(spark, folder):
    meta = brute.rows(folder, "film_metadata")
    n = len(meta)
    want = [{"column_name": c, "rows": n, "nulls": sum(r[c] is None for r in meta),
             "kept": sum(r[c] is None for r in meta) < 0.9 * n} for c in meta[0]]
    assert_same_rows(M.metadata_null_profile(spark, folder).collect(), want, ["column_name", "rows", "nulls", "kept"])


def test_approx_distinct_within_tolerance(spark, folder):
    meta = brute.rows(folder, "film_metadata")
    for row in M.approx_distinct_per_column(spark, folder).collect():
        vals = [r[row.column_name] for r in meta]
        true = len({v for v in vals if v is not None})
        assert row.exact_nulls == sum(v is None for v in vals)
        assert abs(row.approx_distinct - true) <= 0.05 * true


def test_repeated_metadata_ids(spark, folder):
    kept = brute.clean_metadata(folder)
    groups = {}
    for r in kept:
        if r["imdb_id"] is not None:
            groups.setdefault(r["imdb_id"], []).append(r["kaggle_id"])
    want = [{"imdb_id": i, "rows": len(ids), "distinct_kaggle_ids": len({x for x in ids if x is not None})}
            for i, ids in groups.items() if len(ids) >= 2]
    assert_same_rows(M.metadata_repeated_ids(spark, folder).collect(), want, ["imdb_id", "rows", "distinct_kaggle_ids"])


def test_rating_value_counts(spark, folder):
    c = Counter()
    for r in ratings(folder):
        if r["movieId"] is not None and r["rating"] is not None:
            c[(r["movieId"], r["rating"])] += r["userId"] is not None
    want = [{"movieId": m, "rating": v, "count": n} for (m, v), n in c.items()]
    got = RT.rating_value_counts(spark, folder).collect()
    assert_same_rows(got, want, ["movieId", "rating", "count"])


def test_first_and_load_ratings(spark, folder):
    rows = ratings(folder)
    first = RT.first_ratings(spark, folder).collect()
    want = [dict(r, ordinal=i) for i, r in enumerate(rows[:10_000])]
    assert_same_rows(first, want, ["ordinal", "userId", "movieId", "rating", "timestamp"])
    loaded = RT.load_ratings_table(spark, folder)
    assert loaded.count() == len(rows)
    sample = {r["index"]: r for r in loaded.filter("index % 997 = 0").collect()}
    import datetime as dt
    for i, r in sample.items():
        assert rows[i]["userId"] == r.userId and rows[i]["rating"] == r.rating
        assert r.timestamp == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=rows[i]["timestamp"])


def test_late_ratings(spark, folder):
    best, want = {}, []
    for i, r in enumerate(ratings(folder)):
        m = best.get(r["userId"])
        if m is not None and m > r["timestamp"]:
            want.append(dict(r, index=i, lag_seconds=m - r["timestamp"]))
        best[r["userId"]] = r["timestamp"] if m is None else max(m, r["timestamp"])
    cols = ["index", "userId", "movieId", "rating", "timestamp", "lag_seconds"]
    assert_same_rows(RT.late_ratings(spark, folder).collect(), want, cols)


def test_late_ratings_with_small_chunks(spark, folder):
    """The two-level running maximum gives the same rows when chunks are tiny."""
    from pyspark.sql import functions as F

    idx = RT.indexed_ratings(RT.inputs.user_ratings(spark, folder))
    scanned = RT.with_earlier_max(idx, chunk_rows=1000)
    got = scanned.filter(F.col("earlier_max") > F.col("timestamp")).select("index").collect()
    want = RT.late_ratings(spark, folder).collect()
    assert sorted(r["index"] for r in got) == sorted(r["index"] for r in want)


def test_repeated_ratings(spark, folder):
    c = Counter((r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in ratings(folder))
    want = [{"userId": k[0], "movieId": k[1], "rating": k[2], "timestamp": k[3], "copies": n}
            for k, n in c.items() if n >= 2]
    got = RT.repeated_ratings(spark, folder).collect()
    assert_same_rows(got, want, ["userId", "movieId", "rating", "timestamp", "copies"])
    assert len(ratings(folder)) - sum(r.copies - 1 for r in got) == len(c)


def test_matches_and_unmatched(spark, folder):
    films = brute.clean_wiki_films(folder)
    meta = brute.clean_metadata(folder)
    meta_ids = {m["imdb_id"] for m in meta if m["imdb_id"] is not None}
    film_ids = {f["imdb_id"] for f in films if f["imdb_id"] is not None}
    pairs = MV.wiki_metadata_matches(spark, folder).collect()
    assert len(pairs) == len(brute.build_movies(folder))
    un_w = MV.unmatched_wiki_films(spark, folder).collect()
    want_w = [f for f in films if f["imdb_id"] is None or f["imdb_id"] not in meta_ids]
    assert_same_rows(un_w, want_w, ["imdb_id", "source_file", "position", "title", "url"])
    assert len(un_w) + len({p.imdb_id for p in pairs}) == len(films)
    un_m = MV.unmatched_metadata_films(spark, folder).collect()
    want_m = [m for m in meta if m["imdb_id"] is None or m["imdb_id"] not in film_ids]
    assert_same_rows(un_m, want_m, ["kaggle_id", "imdb_id", "title", "release_date"])


def test_fill_counts(spark, folder):
    movies = brute.build_movies(folder)
    got = {r.field: r for r in MV.reconciliation_fill_counts(spark, folder).collect()}
    for field in ("runtime", "budget", "revenue"):
        r = got[field]
        assert r.kept_metadata + r.filled_from_wiki + r.zero_to_null + r.null_metadata == len(movies)
        assert sum(m[field] is not None for m in movies) == r.kept_metadata + r.filled_from_wiki


def test_orphan_ratings(spark, folder):
    movie_ids = {m["kaggle_id"] for m in brute.build_movies(folder) if m["kaggle_id"] is not None}
    meta_ids = {m["kaggle_id"] for m in brute.clean_metadata(folder) if m["kaggle_id"] is not None}
    c = Counter(r["movieId"] for r in ratings(folder)
                if r["userId"] is not None and r["movieId"] is not None and r["rating"] is not None
                and r["movieId"] not in movie_ids)
    want = [{"movieId": m, "ratings": n, "in_metadata": m in meta_ids} for m, n in c.items()]
    assert_same_rows(MV.orphan_ratings(spark, folder).collect(), want, ["movieId", "ratings", "in_metadata"])


def _cell(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    return json.dumps(v) if not isinstance(v, (list,)) else v


def test_movies_profiles(spark, folder):
    movies = brute.build_movies(folder)
    n = len(movies)
    prof = MV.movies_null_profile(spark, folder).collect()
    want = [{"column_name": c, "rows": n, "nulls": sum(m[c] is None for m in movies)} for c in MV.MOVIES_COLUMNS]
    assert_same_rows(prof, want, ["column_name", "rows", "nulls"])
    consts = {r.column_name: r for r in MV.movies_constant_columns(spark, folder).collect()}
    assert len(consts) == 31
    vc = MV.movies_value_counts(spark, folder).collect()
    for c in MV.MOVIES_COLUMNS:
        values = Counter(json.dumps(m[c], default=str, sort_keys=True) if m[c] is not None else None for m in movies)
        assert consts[c].distinct_values == len(values), c
        assert consts[c].constant == (len(values) == 1)
        mine = sorted([r for r in vc if r.column_name == c], key=lambda r: r.rank)
        assert sorted(r["count"] for r in mine) == sorted(values.values()), c
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        for a, b in zip(mine, mine[1:]):
            assert a["count"] > b["count"] or (a["count"] == b["count"] and (b.value is None or
                                                                             (a.value is not None and a.value < b.value)))


def test_conversion_report_shape(spark, folder):
    rows = MV.conversion_report(spark, folder).collect()
    assert len(rows) == 12
    assert {(r.source, r.column_name) for r in rows} >= {("user_ratings", "timestamp"), ("wiki_records", "budget")}
    wiki = {r.column_name: r for r in rows if r.source == "wiki_records"}
    films = brute.deduped(folder)
    kept = {k for k, (_, _, keep) in brute.null_counts(films).items() if keep}
    toks = [brute.money_token(brute.text_of(f["clean"].get("Box office"))) for f in films] if "Box office" in kept else []
    toks = [t for t in toks if t is not None]
    assert wiki["box_office"].present == len(toks)
    assert wiki["box_office"].failed == sum(brute.token_dollars(t) is None for t in toks)


def test_input_row_counts(spark, folder):
    got = {r.source: r.rows for r in MV.input_row_counts(spark, folder).collect()}
    assert got == {t: len(brute.rows(folder, t)) for t in ("wiki_records", "film_metadata", "user_ratings")}


def test_movies_with_ratings(spark, folder):
    df = MV.movies_with_ratings(spark, folder)
    cols = [c for c in df.columns if c.startswith("rating_")]
    values = sorted({r["rating"] for r in ratings(folder) if r["rating"] is not None and r["movieId"] is not None})
    assert cols == ["rating_" + str(v) for v in values]
    movie_ids = {m["kaggle_id"] for m in brute.build_movies(folder) if m["kaggle_id"] is not None}
    c = Counter((r["movieId"], r["rating"]) for r in ratings(folder)
                if r["movieId"] in movie_ids and r["rating"] is not None and r["userId"] is not None)
    for row in df.collect():
        for v in values:
            assert row["rating_" + str(v)] == c.get((row.kaggle_id, v), 0)
