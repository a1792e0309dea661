"""Whole-table checks of the cleaning jobs against the plain-Python rules."""

from __future__ import annotations

import os

import pytest

from scour.plans import metadata as M
from scour.plans import movies as MV
from scour.plans import wiki_jobs as WJ

from tests import brute
from tests.helpers import assert_same_rows

FILM_COLS = ["imdb_id", "source_file", "position", "url", "imdb_link", "title", "box_office", "budget",
             "release_date", "running_time", *brute.ARRAYS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_film_records(spark, folder):
    got = WJ.film_records(spark, folder).collect()
    want = [{"source_file": r["source_file"], "position": r["position"]} for r in brute.film_rows(folder)]
    assert_same_rows(got, want, ["source_file", "position"])


def test_dedupe_keeps_first_per_id(spark, folder):
    got = WJ.dedupe_wiki_films(spark, folder).collect()
    want = [{"imdb_id": r["imdb_id"], "source_file": r["source_file"], "position": r["position"],
             "record": r["record"]} for r in brute.deduped(folder)]
    assert_same_rows(got, want, ["imdb_id", "source_file", "position", "record"])
    assert sum(1 for r in got if r.imdb_id is None) <= 1


def test_sparse_columns(spark, folder):
    got = WJ.wiki_sparse_columns(spark, folder).collect()
    want = [{"field": k, "rows": n, "nulls": nulls, "kept": kept}
            for k, (n, nulls, kept) in brute.null_counts(brute.deduped(folder)).items()]
    assert_same_rows(got, want, ["field", "rows", "nulls", "kept"])


def test_clean_wiki_films(spark, folder):
    got = WJ.clean_wiki_films(spark, folder).collect()
    assert_same_rows(got, brute.clean_wiki_films(folder), FILM_COLS)


def test_clean_film_metadata(spark, folder):
    df = M.clean_film_metadata(spark, folder)
    assert df.columns == list(M.CLEAN_COLUMNS)
    assert_same_rows(df.collect(), brute.clean_metadata(folder), list(M.CLEAN_COLUMNS))


def test_build_movies(spark, folder):
    df = MV.build_movies(spark, folder)
    assert df.columns == list(MV.MOVIES_COLUMNS)
    assert_same_rows(df.collect(), brute.build_movies(folder), list(MV.MOVIES_COLUMNS))


def test_conversion_failures_match_report(spark, folder):
    fails = M.conversion_failures(spark, folder).groupBy("column_name").count().collect()
    report = {r.column_name: r.failed for r in MV.conversion_report(spark, folder).collect()
              if r.source == "film_metadata"}
    assert len(report) == 8
    for r in fails:
        assert report[r.column_name] == r["count"]
    assert sum(report.values()) == sum(r["count"] for r in fails)


def test_text_columns_per_record(spark, folder):
    films = brute.film_rows(folder)
    got = {(r.source_file, r.position): r for r in WJ.wiki_box_office(spark, folder).collect()}
    assert len(got) == len(films)
    for f in films:
        c = brute.clean(f["fields"])
        text = brute.text_of(c.get("Box office"))
        row = got[(f["source_file"], f["position"])]
        assert row.text == text and row.box_office == brute.money(text)
    rt = {(r.source_file, r.position): r for r in WJ.wiki_running_times(spark, folder).collect()}
    for f in films:
        c = brute.clean(f["fields"])
        present = "Running time" in c and c["Running time"] is not None
        assert rt[(f["source_file"], f["position"])].running_time == brute.minutes(
            present, brute.text_of(c.get("Running time")))
