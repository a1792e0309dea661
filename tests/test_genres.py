"""Ratings by genre, against a plain count over the movies table."""

from __future__ import annotations

import ast
from collections import Counter, defaultdict

from scour.functions.literals import literal_names
from scour.plans import movies as MV

from tests import brute
from tests.helpers import assert_same_rows


def test_names_are_read_as_python_reads_them():
    assert literal_names("""[{'id': 1, 'name': 'Drama'}, {"name": "Rock 'n' Roll"}, {'name': 'caf\\xe9'}, {'name': 'Drama'}]""") == \
        ["Drama", "Rock 'n' Roll", "café"]
    for text in (None, "", "[]", "{'name': 'x'}", "[{'name': 3}]", "['name']", "[{'name': 'x'", "[" * 5000, "nothing"):
        assert literal_names(text) == [], text


def test_genre_counts_equal_a_plain_count(spark, sf0001, data_root):
    for folder in (sf0001, f"{data_root}/odd"):
        genres = defaultdict(set)
        for row in MV.build_movies(spark, folder).select("kaggle_id", "genres").collect():
            if row.kaggle_id is not None:
                genres[row.kaggle_id].update(g["name"] for g in ast.literal_eval(row.genres or "[]"))
        count, films = Counter(), defaultdict(set)
        for r in brute.rows(folder, "user_ratings"):
            if None not in (r["userId"], r["movieId"], r["rating"]) and r["movieId"] in genres:
                for genre in genres[r["movieId"]] or {None}:
                    count[genre, r["rating"]] += 1
                    films[genre, r["rating"]].add(r["movieId"])
        want = [{"genre": g, "rating": v, "count": n, "films": len(films[g, v])} for (g, v), n in count.items()]
        assert want
        assert_same_rows(MV.genre_rating_counts(spark, folder).collect(), want, ["genre", "rating", "count", "films"])
