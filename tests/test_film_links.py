"""Film attributes, records linked by title and year, and merged ratings, against plain versions of the rules."""

from __future__ import annotations

import ast
import datetime as dt
import json
import re

import pytest

from scour.functions.literals import literal_entries
from scour.plans import attributes, links
from scour.plans import metadata as M
from scour.plans import movies as MV

from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_entries_of_literals():
    assert literal_entries("""[{'id': 1, 'name': 'Drama'}, {"name": "Rock 'n' Roll"}, {'iso_639_1': 'fr', 'name': None}, {'name': 'Drama', 'id': 1}, {'x': 1}]""") == [
        {"code": "1", "name": "Drama"}, {"code": None, "name": "Rock 'n' Roll"}, {"code": "fr", "name": None}]
    assert literal_entries("{'id': 7, 'name': 'caf\\xe9'}") == [{"code": "7", "name": "café"}]
    for text in (None, "", "[]", "{}", "['name']", "[{'id': 1}", "7", "[" * 5000, "nothing", "[{'id': True}]"):
        assert literal_entries(text) == [], text


def test_attributes_equal_a_plain_reading(spark, folder):
    want = set()
    for row in MV.build_movies(spark, folder).select("kaggle_id", *attributes.LISTED, attributes.SINGLE).collect():
        for name in (*attributes.LISTED, attributes.SINGLE):
            if row.kaggle_id is not None and row[name]:
                value = ast.literal_eval(row[name])
                for item in [value] if name == attributes.SINGLE else value:
                    code = next((item[k] for k in ("id", "iso_3166_1", "iso_639_1") if k in item), None)
                    want.add((row.kaggle_id, name, None if code is None else str(code), item.get("name")))
    got = [tuple(r) for r in attributes.film_attributes(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_attributes_of_odd_texts(spark):
    genre = "[{'id': 1, 'name': 'Drama'}]"
    rows = [(1, genre, None, "[]", "text", "{'id': 2, 'name': 'Saga'}"), (1, genre, None, None, None, genre), (None, genre, None, None, None, None), (2, "{'id': 1}", None, None, None, None)]
    movies = spark.createDataFrame(rows, "kaggle_id long, " + ", ".join(f"{c} string" for c in (*attributes.LISTED, attributes.SINGLE)))
    assert {tuple(r) for r in attributes.attributes_of(movies).collect()} == {(1, "genres", "1", "Drama"), (1, "belongs_to_collection", "2", "Saga")}


def plainly_relinked(films, meta):
    """The rules, one film and one metadata row at a time."""
    key = lambda title: None if title is None else " ".join(title.lower().split())
    for f in films:
        title, year = key(f["title"]), f["year"]
        own = [(key(m["title"]), m["release_date"] and m["release_date"].year) for m in meta if f["imdb_id"] and m["imdb_id"] == f["imdb_id"]]
        if f["imdb_id"] is None:
            problem = "no_id"
        elif own and None not in (title, year) and all(None not in m and m[0] != title and m[1] != year for m in own):
            problem = "other_film"
        else:
            continue
        found = {m["kaggle_id"] for m in meta if None not in (title, year, m["kaggle_id"], m["release_date"]) and key(m["title"]) == title and m["release_date"].year == year}
        yield {**f, "problem": problem, "candidates": len(found), "kaggle_id": min(found) if len(found) == 1 else None}


COLUMNS = ["source_file", "position", "problem", "imdb_id", "title", "year", "candidates", "kaggle_id"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_relinked_films_equal_the_plain_rules(spark, data_root, name):
    folder, films = f"{data_root}/{name}", []
    for r in brute.rows(folder, "wiki_records"):
        record = json.loads(r["record"])
        if ("Director" in record or "Directed by" in record) and "No. of episodes" not in record:
            text = lambda k: record[k] if isinstance(record.get(k), str) else None
            found = re.search("tt[0-9]{7}", text("imdb_link") or "")
            films.append({"source_file": r["source_file"], "position": r["position"], "imdb_id": found and found[0], "title": text("title"),
                          "year": record["year"] if type(record.get("year")) is int else None})
    meta = [r.asDict() for r in M.clean_film_metadata(spark, folder).collect()]
    want = list(plainly_relinked(films, meta))
    assert want
    assert_same_rows(links.relink_films(spark, folder).collect(), want, COLUMNS)


def test_relinked_films_of_made_up_records(spark):
    films = [("f", i, *row) for i, row in enumerate([
        ("tt0000001", "The  Wrong One", 1990), ("tt0000001", "right", 1990), ("tt0000001", "Other", 2000), ("tt0000001", None, 1990), ("tt0000002", "x", 1990),
        (None, "THE wrong one ", 1990), (None, "Twice", 1991), (None, None, None), ("tt0000003", "x", 1990)])]
    meta = [("tt0000001", 1, "Right", dt.date(2000, 1, 1)), ("tt0000009", 2, "the wrong one", dt.date(1990, 5, 5)), ("tt0000009", 2, "the wrong one", dt.date(1990, 5, 5)),
            (None, 3, "Twice", dt.date(1991, 1, 1)), (None, 4, "twice", dt.date(1991, 2, 1)), ("tt0000002", 5, None, dt.date(1980, 1, 1))]
    films = spark.createDataFrame(films, "source_file string, position long, imdb_id string, title string, year long")
    meta = spark.createDataFrame(meta, "imdb_id string, kaggle_id long, title string, release_date date")
    want = list(plainly_relinked([r.asDict() for r in films.collect()], [r.asDict() for r in meta.collect()]))
    assert [(w["position"], w["candidates"], w["kaggle_id"]) for w in want] == [(0, 1, 2), (5, 1, 2), (6, 2, None), (7, 0, None)]
    assert_same_rows(links.relinked(films, meta).collect(), want, COLUMNS)
