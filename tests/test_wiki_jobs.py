"""Record-level jobs checked against the plain-Python rules."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from scour.plans import wiki_jobs as WJ

from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _json_map(m):
    return {k: json.loads(v) for k, v in m.items()} if m is not None else None


def test_read_wiki_records(spark, folder):
    got = {(r.source_file, r.position): r for r in WJ.read_wiki_records(spark, folder).collect()}
    recs = brute.wiki(folder)
    assert len(got) == len(recs)
    for r in recs:
        row = got[(r["source_file"], r["position"])]
        assert _json_map(row.record) == r["fields"] and row.n_keys == len(r["fields"])


def test_key_inventory(spark, folder):
    recs = brute.wiki(folder)
    counts, nulls = Counter(), Counter()
    for r in recs:
        for k, v in r["fields"].items():
            counts[k] += 1
            nulls[k] += v is None
    order = sorted(counts, key=lambda k: [ord(c) for c in k])
    want = [{"key": k, "records": counts[k], "null_values": nulls[k], "rank": i + 1} for i, k in enumerate(order)]
    assert_same_rows(WJ.wiki_key_inventory(spark, folder).collect(), want, ["key", "records", "null_values", "rank"])


def test_clean_key_inventory(spark, folder):
    counts, nulls = Counter(), Counter()
    for r in brute.film_rows(folder):
        for k, v in brute.clean(r["fields"]).items():
            counts[k] += 1
            nulls[k] += v is None
    order = sorted(counts)
    want = [{"key": k, "records": counts[k], "null_values": nulls[k], "rank": i + 1} for i, k in enumerate(order)]
    assert_same_rows(WJ.clean_key_inventory(spark, folder).collect(), want, ["key", "records", "null_values", "rank"])


def test_filter_counts(spark, folder):
    recs = brute.wiki(folder)
    row = WJ.wiki_filter_counts(spark, folder).collect()[0]
    dl = [r for r in recs if any(k in r["fields"] for k in brute.DIRECTOR_KEYS) and "imdb_link" in r["fields"]]
    assert (row.raw_records, row.with_director_and_link, row.film_records) == (
        len(recs), len(dl), len(brute.film_rows(folder)))


def test_fold_and_merge(spark, folder):
    films = {(r["source_file"], r["position"]): r["fields"] for r in brute.film_rows(folder)}
    folded = WJ.fold_alt_titles(spark, folder).collect()
    merged = WJ.merge_key_aliases(spark, folder).collect()
    cleaned = WJ.clean_film_records(spark, folder).collect()
    assert len(folded) == len(merged) == len(cleaned) == len(films)
    names = {"Writer(s)": "writers", "Release date": "release_date", "Composer(s)": "composers",
             "Producer(s)": "producers", "Production company(s)": "production_companies", "Country": "country",
             "Director": "director", "Distributor": "distributor", "Editor(s)": "editors",
             "Running time": "running_time"}
    for row in folded:
        d = films[(row.source_file, row.position)]
        alt = {k: v for k, v in d.items() if k in brute.ALT_KEYS}
        assert _json_map(row.alt_titles) == (alt or None)
        assert _json_map(row.record) == {k: v for k, v in d.items() if k not in brute.ALT_KEYS}
    for row in merged:
        d = films[(row.source_file, row.position)]
        for target, keys in brute.RULES.items():
            present = [k for k in keys if k in d]
            want = d[present[0]] if present else None
            got = getattr(row, names[target])
            assert (json.loads(got) if got is not None else None) == want
    for row in cleaned:
        assert _json_map(row.record) == brute.clean(films[(row.source_file, row.position)])


def test_imdb_ids(spark, folder):
    got = WJ.wiki_imdb_ids(spark, folder).collect()
    want = [{"source_file": r["source_file"], "position": r["position"],
             "imdb_link": r["fields"].get("imdb_link") if isinstance(r["fields"].get("imdb_link"), str) else None,
             "imdb_id": brute.imdb_id(r["fields"])} for r in brute.wiki(folder)]
    assert_same_rows(got, want, ["source_file", "position", "imdb_link", "imdb_id"])


def test_flatten_record_values(spark, folder):
    fields = ["Box office", "Budget", "Release date", "Running time"]
    want = []
    for r in brute.film_rows(folder):
        c = brute.clean(r["fields"])
        for f in fields:
            if f in c:
                want.append({"source_file": r["source_file"], "position": r["position"], "field": f,
                             "text": brute.text_of(c[f])})
    assert_same_rows(WJ.flatten_record_values(spark, folder).collect(), want,
                     ["source_file", "position", "field", "text"])


def _kind(v):
    if isinstance(v, str):
        return "strings"
    if isinstance(v, list):
        return "lists"
    if v is None:
        return "nulls"
    if isinstance(v, bool) or isinstance(v, dict):
        return "others"
    return "numbers"


def test_value_kind_profile(spark, folder):
    prof = {}
    for r in brute.film_rows(folder):
        for k, v in r["fields"].items():
            prof.setdefault(k, Counter())[_kind(v)] += 1
    want = [{"key": k, **{c: p[c] for c in ("strings", "lists", "numbers", "nulls", "others")},
             "non_strings": p["lists"] + p["numbers"] + p["others"]} for k, p in prof.items()]
    cols = ["key", "strings", "lists", "numbers", "nulls", "others", "non_strings"]
    assert_same_rows(WJ.value_kind_profile(spark, folder).collect(), want, cols)


def test_money_format_coverage(spark, folder):
    import re
    want = []
    films = brute.deduped(folder)
    for name, key in (("box_office", "Box office"), ("budget", "Budget")):
        c = Counter()
        for r in films:
            text = brute.text_of(r["clean"].get(key))
            if text is None:
                continue
            text = re.sub(brute.RANGE, "$", text)
            w = re.search(brute.WORD, text, flags=re.I) is not None
            d = re.search(brute.DIGITS, text, flags=re.I) is not None
            c["values"] += 1
            c["word_form"] += w
            c["digit_form"] += d
            c["both"] += w and d
            c["neither"] += not w and not d
        want.append({"field": name, **{k: c[k] for k in ("values", "word_form", "digit_form", "both", "neither")}})
    cols = ["field", "values", "word_form", "digit_form", "both", "neither"]
    assert_same_rows(WJ.money_format_coverage(spark, folder).collect(), want, cols)


def test_records_with_key(spark, folder):
    want = [{"source_file": r["source_file"], "position": r["position"],
             "url": r["fields"]["url"] if isinstance(r["fields"].get("url"), str) else None,
             "value": r["fields"]["Arabic"]}
            for r in brute.film_rows(folder) if r["fields"].get("Arabic") is not None]
    got = [dict(r.asDict(), value=json.loads(r.value)) for r in WJ.records_with_key(spark, folder).collect()]
    assert_same_rows(got, want, ["source_file", "position", "url", "value"])


def test_positional_views(spark, folder):
    recs = brute.wiki(folder)
    cols = ["ordinal", "source_file", "position", "record"]
    full = [{"ordinal": i, "source_file": r["source_file"], "position": r["position"], "record": r["record"]}
            for i, r in enumerate(recs)]
    assert_same_rows(WJ.head_wiki_records(spark, folder).collect(), full[:5], cols)
    assert_same_rows(WJ.tail_wiki_records(spark, folder).collect(), full[-5:], cols)
    assert [r.ordinal for r in WJ.tail_wiki_records(spark, folder).collect()] == [r["ordinal"] for r in full[-5:]]
    assert_same_rows(WJ.slice_wiki_records(spark, folder, start=100, stop=105).collect(), full[100:105], cols)
    assert_same_rows(WJ.slice_wiki_records(spark, folder).collect(), full[3600:3605], cols)


def test_duplicate_ids(spark, folder):
    groups = {}
    for r in brute.film_rows(folder):
        i = brute.imdb_id(r["fields"])
        if i is not None:
            groups.setdefault(i, []).append(r)
    want = []
    for i, rs in groups.items():
        if len(rs) >= 2:
            first = rs[0]
            want.append({"imdb_id": i, "records": len(rs), "first_file": first["source_file"],
                         "first_position": first["position"],
                         "exact_copies": sum(1 for r in rs[1:] if r["record"] == first["record"])})
    got = WJ.duplicate_wiki_ids(spark, folder).collect()
    assert_same_rows(got, want, ["imdb_id", "records", "first_file", "first_position", "exact_copies"])
    with_id = sum(len(rs) for rs in groups.values())
    assert sum(r.records - 1 for r in got) == with_id - len(groups)


def test_case_clashes(spark, folder):
    recs = brute.wiki(folder)
    folded = {}
    for r in recs:
        for k in r["fields"]:
            folded.setdefault(k.lower(), set()).add(k)
    want = []
    for f, keys in folded.items():
        if len(keys) < 2:
            continue
        for k in keys:
            holding = [r for r in recs if k in r["fields"]]
            shared = [r for r in holding if sum(1 for x in r["fields"] if x.lower() == f) > 1]
            want.append({"key": k, "folded": f, "records": len(holding), "shared_records": len(shared)})
    assert_same_rows(WJ.wiki_key_case_clashes(spark, folder).collect(), want,
                     ["key", "folded", "records", "shared_records"])


def test_alias_conflicts(spark, folder):
    names = {"Writer(s)": "writers", "Release date": "release_date", "Composer(s)": "composers",
             "Producer(s)": "producers", "Production company(s)": "production_companies", "Country": "country",
             "Director": "director", "Distributor": "distributor", "Editor(s)": "editors",
             "Running time": "running_time"}
    want = []
    for r in brute.film_rows(folder):
        d = r["fields"]
        for target, keys in brute.RULES.items():
            present = [k for k in keys if k in d]
            for k in present[1:]:
                if d[k] != d[present[0]]:
                    want.append({"source_file": r["source_file"], "position": r["position"],
                                 "target": names[target], "winner_key": present[0], "loser_key": k,
                                 "loser_value": d[k]})
    got = [dict(r.asDict(), loser_value=json.loads(r.loser_value)) for r in WJ.alias_conflicts(spark, folder).collect()]
    assert_same_rows(got, want, ["source_file", "position", "target", "winner_key", "loser_key", "loser_value"])


def test_records_per_file(spark, folder):
    recs = brute.wiki(folder)
    kept = {(r["source_file"], r["position"]) for r in brute.deduped(folder)}
    films = {(r["source_file"], r["position"]) for r in brute.film_rows(folder)}
    per = {}
    for r in recs:
        c = per.setdefault(r["source_file"], Counter())
        c["records"] += 1
        c["film_records"] += (r["source_file"], r["position"]) in films
        c["kept_records"] += (r["source_file"], r["position"]) in kept
    want = [{"source_file": f, **c} for f, c in per.items()]
    assert_same_rows(WJ.records_per_file(spark, folder).collect(), want,
                     ["source_file", "records", "film_records", "kept_records"])


def test_wide_table_has_a_column_per_key(spark, folder):
    df = WJ.wiki_records_wide(spark, folder)
    keys = {k for r in brute.wiki(folder) for k in r["fields"]}
    assert len(df.columns) == len(keys) + 2
    assert len({c.lower() for c in df.columns}) == len(df.columns)
    assert df.count() == len(brute.wiki(folder))


def test_explore_runs(spark, folder):
    rows = WJ.explore_wiki_records(spark, folder).collect()
    steps = {r.step: r.value for r in rows}
    assert int(steps[1]) == len(brute.wiki(folder)) and int(steps[4]) == len(brute.film_rows(folder))
