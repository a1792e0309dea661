"""Plain-Python versions of the cleaning rules, used as test oracles.

They follow the written rules one value at a time with Python's ``re`` and
``json`` on small tables, which makes them slow but easy to check by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

DIRECTOR_KEYS = ("Director", "Directed by")
ALT_KEYS = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
            "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer", "Original title",
            "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]
RULES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}
ARRAYS = {"country": "Country", "language": "Language", "production_companies": "Production company(s)",
          "distributor": "Distributor", "producers": "Producer(s)", "director": "Director", "starring": "Starring",
          "cinematography": "Cinematography", "editors": "Editor(s)", "writers": "Writer(s)",
          "composers": "Composer(s)", "based_on": "Based on"}

WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
DIGITS = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
RANGE = r"\$.*[-—–](?![a-z])"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
MONTH = "(?:" + "|".join(MONTHS) + ")"
DA, DB, DC, DD = MONTH + r"\s[123]\d,\s\d{4}", r"\d{4}.[01]\d.[123]\d", MONTH + r"\s\d{4}", r"\d{4}"
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def wiki(folder):
    out = []
    for r in rows(folder, "wiki_records"):
        out.append(dict(r, fields=json.loads(r["record"])))
    out.sort(key=lambda r: (r["source_file"], r["position"]))
    return out


def is_film(d):
    return any(k in d for k in DIRECTOR_KEYS) and "imdb_link" in d and "No. of episodes" not in d


def clean(d):
    d = dict(d)
    alt = {k: d.pop(k) for k in ALT_KEYS if k in d}
    if alt:
        d["alt_titles"] = alt
    merged = {}
    for target, keys in RULES.items():
        for k in keys:
            if k in d:
                merged[target] = d[k]
                break
    for keys in RULES.values():
        for k in keys:
            d.pop(k, None)
    d.update(merged)
    return d


def imdb_id(d):
    link = d.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def text_of(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(e, str) for e in v):
        return " ".join(v)
    return None


def money_token(text, citations=False):
    if text is None:
        return None
    t = re.sub(RANGE, "$", text)
    if citations:
        t = re.sub(r"\[\d+\]\s*", "", t)
    m = re.search(f"({WORD}|{DIGITS})", t, flags=re.IGNORECASE)
    return m.group(1) if m else None


def token_dollars(token):
    """The number after the dollar sign, times a million or billion if a scale word follows."""
    found = re.fullmatch(r"\$\s*(?P<number>[\d.,]+)\s*(?:(?P<scale>[mb])illi?on)?", token or "", re.IGNORECASE)
    number = found["number"].replace(",", "") if found else ""
    if not number or number.count(".") > 1:
        return None
    return float(number) * {"m": 1e6, "b": 1e9}.get((found["scale"] or "").lower(), 1)


def money(text, citations=False):
    return token_dollars(money_token(text, citations))


def date_token(text):
    if text is None:
        return None
    m = re.search(f"({DA}|{DB}|{DC}|{DD})", text)
    return m.group(1) if m else None


def token_date(tok):
    if tok is None:
        return None
    try:
        if re.fullmatch(DA, tok):
            mon, day, year = re.fullmatch(r"(\w+)\s(\d\d),\s(\d{4})", tok).groups()
            return dt.date(int(year), MONTHS.index(mon) + 1, int(day))
        if re.fullmatch(DC, tok):
            mon, year = re.fullmatch(r"(\w+)\s(\d{4})", tok).groups()
            return dt.date(int(year), MONTHS.index(mon) + 1, 1)
        if len(tok) == 4:
            return dt.date(int(tok), 1, 1)
        return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
    except ValueError:
        return None


def release_date(text):
    return token_date(date_token(text))


def minutes(raw_present, text):
    if not raw_present:
        return None
    if text is None:
        return 0.0
    m = re.search(DURATION, text)
    if not m:
        return 0.0
    g = [float(x) if x else 0.0 for x in m.groups()]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


def json_text(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def as_array(v, present):
    if not present or v is None:
        return None
    if isinstance(v, str):
        return [v]
    if isinstance(v, list):
        return [e if isinstance(e, str) else (None if e is None else json_text(e)) for e in v]
    return [json_text(v)]


def film_rows(folder):
    return [r for r in wiki(folder) if is_film(r["fields"])]


def deduped(folder):
    seen, out = set(), []
    for r in film_rows(folder):
        i = imdb_id(r["fields"])
        if i in seen:
            continue
        seen.add(i)
        out.append(dict(r, imdb_id=i, clean=clean(r["fields"])))
    return out


def null_counts(films):
    n = len(films)
    fields = {}
    for r in films:
        for k, v in r["clean"].items():
            fields.setdefault(k, 0)
            if v is not None:
                fields[k] += 1
    fields["imdb_id"] = sum(1 for r in films if r["imdb_id"] is not None)
    return {k: (n, n - filled, (n - filled) < 0.9 * n) for k, filled in fields.items()}


def clean_wiki_films(folder):
    films = deduped(folder)
    kept = {k for k, (_, _, keep) in null_counts(films).items() if keep}
    out = []
    for r in films:
        c = {k: v for k, v in r["clean"].items() if k in kept}
        row = {
            "imdb_id": r["imdb_id"] if "imdb_id" in kept else None,
            "source_file": r["source_file"], "position": r["position"],
            "url": c.get("url") if isinstance(c.get("url"), str) else None,
            "imdb_link": c.get("imdb_link") if isinstance(c.get("imdb_link"), str) else None,
            "title": c.get("title") if isinstance(c.get("title"), str) else None,
            "box_office": money(text_of(c.get("Box office"))),
            "budget": money(text_of(c.get("Budget")), citations=True),
            "release_date": release_date(text_of(c.get("Release date"))),
            "running_time": minutes("Running time" in c and c["Running time"] is not None,
                                    text_of(c.get("Running time"))),
        }
        for name, key in ARRAYS.items():
            row[name] = as_array(c.get(key), key in c)
        out.append(row)
    return out


def strip(s):
    return s.strip() if s is not None else None


def integer_text(s):
    t = strip(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def decimal_text(s):
    t = strip(s)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else v


def whole_text(s):
    t = strip(s)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    if not re.search(r"[1-9]", re.split(r"[eE]", t)[0]):
        return 0
    try:
        d = Decimal(t)
        if d != d.to_integral_value():
            return None
    except InvalidOperation:
        return None
    v = int(d)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def iso_date(s):
    t = strip(s)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


CONVERT = {"id": integer_text, "budget": integer_text, "popularity": decimal_text, "release_date": iso_date,
           "runtime": decimal_text, "revenue": decimal_text, "vote_average": decimal_text,
           "vote_count": whole_text}


def clean_metadata(folder):
    out = []
    for r in rows(folder, "film_metadata"):
        if r["adult"] != "False":
            continue
        row = dict(r)
        del row["adult"]
        for c, f in CONVERT.items():
            row[c] = f(r[c])
        row["kaggle_id"] = row.pop("id")
        row["video"] = r["video"] == "True"
        out.append(row)
    return out


def build_movies(folder):
    films = clean_wiki_films(folder)
    meta = clean_metadata(folder)
    by_id = {}
    for m in meta:
        if m["imdb_id"] is not None:
            by_id.setdefault(m["imdb_id"], []).append(m)
    out = []
    for w in films:
        for m in by_id.get(w["imdb_id"], []) if w["imdb_id"] is not None else []:
            def fill(k, wv):
                return wv if k == 0 else (None if k is None else float(k))
            out.append({
                "imdb_id": w["imdb_id"], "kaggle_id": m["kaggle_id"], "title": m["title"],
                "original_title": m["original_title"], "tagline": m["tagline"],
                "belongs_to_collection": m["belongs_to_collection"], "wikipedia_url": w["url"],
                "imdb_link": w["imdb_link"], "runtime": fill(m["runtime"], w["running_time"]),
                "budget": fill(m["budget"], w["budget"]), "revenue": fill(m["revenue"], w["box_office"]),
                "release_date": m["release_date"], "popularity": m["popularity"],
                "vote_average": m["vote_average"], "vote_count": m["vote_count"], "genres": m["genres"],
                "original_language": m["original_language"], "overview": m["overview"],
                "spoken_languages": m["spoken_languages"], "country": w["country"],
                "production_companies": m["production_companies"],
                "production_countries": m["production_countries"], "distributor": w["distributor"],
                "producers": w["producers"], "director": w["director"], "starring": w["starring"],
                "cinematography": w["cinematography"], "editors": w["editors"], "writers": w["writers"],
                "composers": w["composers"], "based_on": w["based_on"],
            })
    return out
