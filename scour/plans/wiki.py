"""Encyclopedia film records: selection, key cleaning, ids, dedup, pruning, typing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions import json_values as J
from scour.functions import patterns as P
from scour.functions.dates import date_token, token_to_date
from scour.functions.durations import duration_minutes
from scour.functions.money import money_token, prepare_money_text, token_to_dollars
from scour.operators import records as R
from scour.operators.tables import dedupe_keep_first
from scour.session import fresh_work_path
from scour.sources.records import parse_record

FIELDS = "fields"
ORDER = ("source_file", "position")

# A record is a film when it names a director and an IMDb link and has no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
EPISODES_KEY = "No. of episodes"

# Alternate-title keys folded into 'alt_titles'; McCune-Reischauer is written
# with a hyphen and with an en dash in the wild, and both are folded.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
)
ALT_TITLES = "alt_titles"

# Alias keys per merged field, highest priority first; the field's own key is last.
ALIAS_RULES = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies ", "Production company(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Running time": ("Length", "Running time"),
}
# Output names of the merged fields.
MERGED_NAMES = {
    "Writer(s)": "writers", "Release date": "release_date", "Composer(s)": "composers",
    "Producer(s)": "producers", "Production company(s)": "production_companies", "Country": "country",
    "Director": "director", "Distributor": "distributor", "Editor(s)": "editors", "Running time": "running_time",
}

# Free-text fields the typed film table reads.
BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME = "Box office", "Budget", "Release date", "Running time"
# Array columns of the typed film table and the merged key each comes from.
ARRAY_FIELDS = {
    "country": "Country", "language": "Language", "production_companies": "Production company(s)",
    "distributor": "Distributor", "producers": "Producer(s)", "director": "Director", "starring": "Starring",
    "cinematography": "Cinematography", "editors": "Editor(s)", "writers": "Writer(s)",
    "composers": "Composer(s)", "based_on": "Based on",
}
# Fields the typed film table reads, which the sparse-field rule may prune.
USED_FIELDS = ("imdb_id", "url", "imdb_link", "title", BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME,
               *ARRAY_FIELDS.values())
# Columns of the typed film table and the field each is read from.
COLUMN_FIELDS = {"imdb_id": "imdb_id", "url": "url", "imdb_link": "imdb_link", "title": "title", "box_office": BOX_OFFICE,
                 "budget": BUDGET, "release_date": RELEASE_DATE, "running_time": RUNNING_TIME, **ARRAY_FIELDS}
MAX_NULL_FRACTION = 0.9


def parsed(records: DataFrame) -> DataFrame:
    """Add ``fields``, the parsed JSON object of each record."""
    return records.withColumn(FIELDS, parse_record(F.col("record")))


def is_film(fields: Column) -> Column:
    return R.has_keys(fields, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,), none_of=(EPISODES_KEY,))


def is_film_text(record: Column) -> Column:
    """The film test on the JSON text itself: a scan of the top-level keys, no value is built."""
    return R.keys_match(F.json_object_keys(record), any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,),
                        none_of=(EPISODES_KEY,))


def has_director_and_link(fields: Column) -> Column:
    return R.has_keys(fields, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,))


def film_rows(records: DataFrame) -> DataFrame:
    """Film records as text: a director key, an IMDb link key and no episode count."""
    return records.filter(is_film_text(F.col("record")))


def select_films(records: DataFrame) -> DataFrame:
    """Parsed film records (adds ``fields``)."""
    return parsed(film_rows(records))


def clean_fields(films: DataFrame) -> DataFrame:
    """Fold alternate titles into one 'alt_titles' object, then merge key aliases."""
    folded = R.fold_into_object(films, ALT_TITLE_KEYS, ALT_TITLES, column=FIELDS)
    return R.merge_key_aliases(folded, ALIAS_RULES, column=FIELDS)


def imdb_link(fields: Column) -> Column:
    return J.as_string(fields[LINK_KEY])


def imdb_id(link: Column) -> Column:
    """Leftmost 'tt' plus seven digits in the link, else NULL."""
    return F.regexp_substr(link, F.lit(P.IMDB_ID))


def link_from_text(record: Column) -> Column:
    """The imdb_link value when it is a JSON string, read by a one-field parse of the text."""
    return J.as_string(F.from_json(record, "struct<imdb_link: variant>").getField(LINK_KEY))


def with_imdb_id(films: DataFrame) -> DataFrame:
    """Add imdb_id, from the parsed record when there is one, else from the text."""
    link = imdb_link(F.col(FIELDS)) if FIELDS in films.columns else link_from_text(F.col("record"))
    return films.withColumn("imdb_id", imdb_id(link))


def first_per_id(films_with_id: DataFrame) -> DataFrame:
    """The first record in file order per imdb_id; records without an id form one group."""
    return dedupe_keep_first(films_with_id, ["imdb_id"], list(ORDER))


def first_film_records(records: DataFrame) -> DataFrame:
    """(imdb_id, source_file, position, record): the first film record per id, as text.

    Selection scans keys only and the id comes from a one-field parse, so the
    full parse is left to the records that survive.
    """
    films = with_imdb_id(film_rows(records)).select("imdb_id", *ORDER, "record")
    return first_per_id(films)


def deduplicated_films(records: DataFrame) -> DataFrame:
    """Film records kept by deduplication, parsed and cleaned, with imdb_id."""
    return clean_fields(parsed(first_film_records(records)))


def field_null_counts(films: DataFrame, rows: int | None = None) -> DataFrame:
    """Per field present in any record (imdb_id included): rows, nulls, fraction, kept.

    A field is null in a record when absent or JSON null; it is kept when its
    nulls are strictly below 90% of the rows.
    """
    if rows is None:
        rows = films.count()
    entries = R.key_entries(films, FIELDS)
    present = entries.groupBy(F.col("key").alias("field")).agg(
        F.count_if(~F.is_variant_null("value")).alias("filled"))
    ids = films.agg(F.lit("imdb_id").alias("field"), F.count("imdb_id").alias("filled"))
    counted = present.filter(F.col("field") != "imdb_id").unionByName(ids)
    total = F.lit(rows).cast("bigint")
    return counted.select(
        "field", total.alias("rows"), (total - F.col("filled")).alias("nulls"),
    ).select(
        "field", "rows", "nulls",
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0)).alias("null_fraction"),
        (F.col("nulls") < F.lit(MAX_NULL_FRACTION) * F.col("rows")).alias("kept"),
    )


def _filled(field: str) -> Column:
    """Whether a cleaned record has a value in a field."""
    if field == "imdb_id":
        return F.col("imdb_id").isNotNull()
    value = F.col(FIELDS)[field]
    return value.isNotNull() & ~F.is_variant_null(value)


def _surviving(films: DataFrame, fields: Sequence[str], filled: Sequence[Column]) -> set[str]:
    """Fields that survive the sparse-field rule, from flags that say which records fill them: one aggregate row."""
    rows = F.count(F.lit(1))
    flags = [((rows - F.count_if(c)) < F.lit(MAX_NULL_FRACTION) * rows).alias(f"k{i}") for i, c in enumerate(filled)]
    return {f for f, kept in zip(fields, films.agg(*flags).first()) if kept}


def kept_fields(films: DataFrame, fields=USED_FIELDS) -> set[str]:
    """Which of ``fields`` survive the sparse-field rule in cleaned film records."""
    return _surviving(films, fields, [_filled(f) for f in fields])


def _field(kept: set[str], name: str) -> Column:
    return F.col(FIELDS)[name] if name in kept else F.lit(None).cast("variant")


def typed_films(films: DataFrame, kept: set[str], *added: str) -> DataFrame:
    """Typed columns of cleaned film records and the columns ``added``; pruned fields read as absent.

    Built in three projections (texts, then tokens, then values) so that each
    intermediate is computed once per row instead of being re-expanded inside
    every expression that uses it.
    """
    texts = films.select(
        (F.col("imdb_id") if "imdb_id" in kept else F.lit(None).cast("string")).alias("imdb_id"),
        "source_file", "position",
        J.as_string(_field(kept, "url")).alias("url"),
        J.as_string(_field(kept, "imdb_link")).alias("imdb_link"),
        J.as_string(_field(kept, "title")).alias("title"),
        J.flatten_text(_field(kept, BOX_OFFICE)).alias("_box_text"),
        J.flatten_text(_field(kept, BUDGET)).alias("_budget_text"),
        J.flatten_text(_field(kept, RELEASE_DATE)).alias("_release_text"),
        (~J.missing(_field(kept, RUNNING_TIME))).alias("_runtime_present"),
        J.flatten_text(_field(kept, RUNNING_TIME)).alias("_runtime_text"),
        *[J.as_string_array(_field(kept, key)).alias(name) for name, key in ARRAY_FIELDS.items()],
        *added,
    )
    tokens = texts.withColumns({
        "_box_token": money_token(prepare_money_text(F.col("_box_text"))),
        "_budget_token": money_token(prepare_money_text(F.col("_budget_text"), citations=True)),
        "_date_token": date_token(F.col("_release_text")),
    })
    return tokens.select(
        "imdb_id", "source_file", "position", "url", "imdb_link", "title",
        token_to_dollars(F.col("_box_token")).alias("box_office"),
        token_to_dollars(F.col("_budget_token")).alias("budget"),
        token_to_date(F.col("_date_token")).alias("release_date"),
        duration_minutes(F.col("_runtime_present"), F.col("_runtime_text")).alias("running_time"),
        *ARRAY_FIELDS, *added,
    )


def clean_films(records: DataFrame) -> DataFrame:
    """Raw records to one typed row per distinct film (the cleaned encyclopedia table).

    Records are read and parsed once: all fields are typed and written to the work folder with a
    flag for each that has a value. The flags then tell which fields are too sparse to keep.
    """
    films = deduplicated_films(records).withColumn("_filled", F.array(*map(_filled, USED_FIELDS)))
    typed = typed_films(films, set(USED_FIELDS), "_filled")
    path = fresh_work_path(records.sparkSession, "typed_films")
    typed.write.parquet(path)
    stored = records.sparkSession.read.schema(typed.schema).parquet(path)
    kept = _surviving(stored, USED_FIELDS, [F.col("_filled")[i] for i in range(len(USED_FIELDS))])
    return stored.select(*[
        F.lit(None).cast(f.dataType).alias(f.name) if COLUMN_FIELDS.get(f.name, f.name) in set(USED_FIELDS) - kept else f.name
        for f in typed.schema.fields if f.name != "_filled"])
