"""Extracted budgets and dates, matched pairs and fill counts, each value against the plain rules."""

from __future__ import annotations

import pytest

from scour.plans import movies as MV
from scour.plans import wiki_jobs as WJ

from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_budgets_and_release_dates(spark, folder):
    budgets, dates = [], []
    for r in brute.film_rows(folder):
        fields = brute.clean(r["fields"])
        place = {"source_file": r["source_file"], "position": r["position"]}
        budgets.append(place | {"budget": brute.money(brute.text_of(fields.get("Budget")), citations=True)})
        dates.append(place | {"release_date": brute.release_date(brute.text_of(fields.get("Release date")))})
    assert_same_rows(WJ.wiki_budget(spark, folder).collect(), budgets, ["source_file", "position", "budget"])
    assert_same_rows(WJ.wiki_release_dates(spark, folder).collect(), dates, ["source_file", "position", "release_date"])


def test_pairs_and_how_their_zeros_are_filled(spark, folder):
    by_id = {}
    for row in brute.clean_metadata(folder):
        by_id.setdefault(row["imdb_id"], []).append(row)
    pairs = [(film, row) for film in brute.clean_wiki_films(folder) if film["imdb_id"] for row in by_id.get(film["imdb_id"], [])]
    both = ["title", "budget", "release_date"]
    want = [{"imdb_id": film["imdb_id"], "source_file": film["source_file"], "position": film["position"], "kaggle_id": row["kaggle_id"],
             **{f"{c}_wiki": film[c] for c in both}, **{f"{c}_kaggle": row[c] for c in both}} for film, row in pairs]
    assert_same_rows(MV.wiki_metadata_matches(spark, folder).collect(), want, list(want[0]))
    counts = []
    for field, other in (("runtime", "running_time"), ("budget", "budget"), ("revenue", "box_office")):
        values = [(row[field], film[other]) for film, row in pairs]
        counts.append({"field": field, "kept_metadata": sum(bool(own) for own, _ in values),
                       "filled_from_wiki": sum(own == 0 and wiki is not None for own, wiki in values),
                       "zero_to_null": sum(own == 0 and wiki is None for own, wiki in values),
                       "null_metadata": sum(own is None for own, _ in values)})
    assert_same_rows(MV.reconciliation_fill_counts(spark, folder).collect(), counts, list(counts[0]))
