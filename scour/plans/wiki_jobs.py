"""Jobs over the encyclopedia records, each taking ``(spark, folder)``.

They read ``wiki_records`` from the input folder and return a DataFrame; the
cleaning and typing steps come from :mod:`scour.plans.wiki`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions import json_values as J
from scour.functions.dates import free_text_date
from scour.functions.durations import duration_minutes
from scour.functions.money import has_digit_form, has_word_form, money_amount, prepare_money_text
from scour.operators import records as R
from scour.operators import tables as T
from scour.plans import inputs
from scour.plans import wiki as W
from scour.sources.records import record_as_json_text


def read_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record parsed into a key -> JSON value text map, with its file and position."""
    df = W.parsed(inputs.wiki_records(spark, folder))
    return df.select("source_file", "position", record_as_json_text(F.col(W.FIELDS)).alias("record"),
                     F.size(W.FIELDS).alias("n_keys"))


def wiki_records_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One column per key seen in any record (JSON value text), absent keys NULL.

    Keys that differ only by case get distinct column names (' (2)' suffix).
    """
    df = W.parsed(inputs.wiki_records(spark, folder))
    return R.records_to_table(df, column=W.FIELDS)


def wiki_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw keys with how many records hold them and how many hold JSON null."""
    df = W.parsed(inputs.wiki_records(spark, folder))
    return R.key_inventory(df, W.FIELDS).select("key", "records", "null_values", "rank")


def wiki_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records, those with a director and an IMDb link, and those also not TV series."""
    df = W.parsed(inputs.wiki_records(spark, folder))
    f = F.col(W.FIELDS)
    return df.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(W.has_director_and_link(f)).alias("with_director_and_link"),
        F.count_if(W.is_film(f)).alias("film_records"),
    )


def film_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records that are films, unchanged."""
    return W.film_rows(inputs.wiki_records(spark, folder)).select("source_file", "position", "record")


def fold_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Film records with their alternate-title keys moved into one alt_titles map."""
    films = W.select_films(inputs.wiki_records(spark, folder))
    folded = R.fold_keys_to_map(films, W.ALT_TITLE_KEYS, W.ALT_TITLES, column=W.FIELDS)
    return folded.select("source_file", "position",
                         record_as_json_text(F.col(W.FIELDS)).alias("record"),
                         record_as_json_text(F.col(W.ALT_TITLES)).alias("alt_titles"))


def merge_key_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten merged fields of each film record as JSON text, by alias priority."""
    films = W.select_films(inputs.wiki_records(spark, folder))
    merged = R.merged_aliases(F.col(W.FIELDS), W.ALIAS_RULES)
    return films.select("source_file", "position",
                        *[F.to_json(merged[t]).alias(W.MERGED_NAMES[t]) for t in W.ALIAS_RULES])


def clean_film_records(spark: SparkSession, folder: str) -> DataFrame:
    """Film records with alternate titles folded and aliases merged, as JSON value texts."""
    films = W.clean_fields(W.select_films(inputs.wiki_records(spark, folder)))
    return films.select("source_file", "position", record_as_json_text(F.col(W.FIELDS)).alias("record"))


def clean_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys of the cleaned film records, with record and JSON-null counts."""
    films = W.clean_fields(W.select_films(inputs.wiki_records(spark, folder)))
    return R.key_inventory(films, W.FIELDS).select("key", "records", "null_values", "rank")


def wiki_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The link string and its seven-digit IMDb id for every record."""
    df = W.parsed(inputs.wiki_records(spark, folder))
    link = W.imdb_link(F.col(W.FIELDS))
    return df.select("source_file", "position", link.alias("imdb_link"), W.imdb_id(link).alias("imdb_id"))


def dedupe_wiki_films(spark: SparkSession, folder: str) -> DataFrame:
    """The first film record in file order per IMDb id (one id-less record at most)."""
    return W.first_film_records(inputs.wiki_records(spark, folder)).select(
        "imdb_id", "source_file", "position", "record")


def wiki_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per field of the deduplicated, cleaned films and whether each survives."""
    films = W.deduplicated_films(inputs.wiki_records(spark, folder))
    return W.field_null_counts(films)


def flatten_record_values(spark: SparkSession, folder: str,
                          fields: Sequence[str] = (W.BOX_OFFICE, W.BUDGET, W.RELEASE_DATE, W.RUNNING_TIME)
                          ) -> DataFrame:
    """Plain text of chosen fields per cleaned film record; absent fields give no row."""
    films = W.clean_fields(W.select_films(inputs.wiki_records(spark, folder)))
    entries = R.key_entries(films, W.FIELDS, keep=("source_file", "position"))
    keys = [F.lit(f) for f in fields]
    return entries.filter(F.col("key").isin(*keys)).select(
        "source_file", "position", F.col("key").alias("field"), J.flatten_text(F.col("value")).alias("text"))


def _films_clean(spark: SparkSession, folder: str) -> DataFrame:
    return W.clean_fields(W.select_films(inputs.wiki_records(spark, folder)))


def wiki_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Box office text of every film record and its dollar amount."""
    films = _films_clean(spark, folder)
    text = J.flatten_text(F.col(W.FIELDS)[W.BOX_OFFICE])
    return films.select("source_file", "position", text.alias("text"), money_amount(text).alias("box_office"))


def wiki_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Budget text of every film record and its dollar amount, citation markers removed."""
    films = _films_clean(spark, folder)
    text = J.flatten_text(F.col(W.FIELDS)[W.BUDGET])
    return films.select("source_file", "position", text.alias("text"),
                        money_amount(text, citations=True).alias("budget"))


def wiki_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Merged release-date text of every film record and the date read from it."""
    films = _films_clean(spark, folder)
    text = J.flatten_text(F.col(W.FIELDS)[W.RELEASE_DATE])
    return films.select("source_file", "position", text.alias("text"), free_text_date(text).alias("release_date"))


def wiki_running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Merged running-time text of every film record and its minutes (0 when unreadable)."""
    films = _films_clean(spark, folder)
    raw = F.col(W.FIELDS)[W.RUNNING_TIME]
    text = J.flatten_text(raw)
    return films.select("source_file", "position", text.alias("text"),
                        duration_minutes(~J.missing(raw), text).alias("running_time"))


def clean_wiki_films(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct film: ids, url, title, money, date, minutes and name lists."""
    return W.clean_films(inputs.wiki_records(spark, folder))


def value_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the film records: counts of string, list, number, null and other values."""
    films = W.select_films(inputs.wiki_records(spark, folder))
    return R.value_kinds(films, W.FIELDS).select(
        "key", "strings", "lists", "numbers", "nulls", "others", "non_strings")


def money_format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many box office and budget texts show the word form, the digit form, both or neither."""
    films = W.deduplicated_films(inputs.wiki_records(spark, folder))
    parts = []
    for name, key in (("box_office", W.BOX_OFFICE), ("budget", W.BUDGET)):
        text = prepare_money_text(J.flatten_text(F.col(W.FIELDS)[key]))
        word, digit = has_word_form(text), has_digit_form(text)
        has = text.isNotNull()
        parts.append(films.agg(
            F.lit(name).alias("field"),
            F.count_if(has).alias("values"),
            F.count_if(has & word).alias("word_form"),
            F.count_if(has & digit).alias("digit_form"),
            F.count_if(has & word & digit).alias("both"),
            F.count_if(has & ~word & ~digit).alias("neither"),
        ))
    return parts[0].unionByName(parts[1])


def records_with_key(spark: SparkSession, folder: str, key: str = "Arabic") -> DataFrame:
    """Film records whose ``key`` holds a non-null value, with their page URL."""
    films = W.select_films(inputs.wiki_records(spark, folder))
    v = F.col(W.FIELDS)[key]
    return films.filter(~J.missing(v)).select(
        "source_file", "position", J.as_string(F.col(W.FIELDS)["url"]).alias("url"), F.to_json(v).alias("value"))


def head_wiki_records(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw records in file order."""
    return T.head_rows(inputs.wiki_records(spark, folder), list(W.ORDER), n)


def tail_wiki_records(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The last ``n`` raw records in file order, with their ordinals over the whole table."""
    return T.tail_rows(inputs.wiki_records(spark, folder), list(W.ORDER), n)


def slice_wiki_records(spark: SparkSession, folder: str, start: int = 3600, stop: int = 3605) -> DataFrame:
    """Raw records at places ``start`` to ``stop - 1`` of file order."""
    return T.slice_rows(inputs.wiki_records(spark, folder), "source_file", "position", start, stop)


def duplicate_wiki_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IMDb ids held by several film records, the record kept and its exact copies.

    Two grouped aggregates (per id and record text, then per id), both combined
    inside each task before their shuffle; no join back to the records.
    """
    films = W.with_imdb_id(W.film_rows(inputs.wiki_records(spark, folder))).filter(F.col("imdb_id").isNotNull())
    per_text = films.groupBy("imdb_id", "record").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "position")).alias("first"))
    per_id = per_text.groupBy("imdb_id").agg(
        F.sum("n").alias("records"),
        F.min(F.struct(F.col("first.source_file").alias("f"), F.col("first.position").alias("p"),
                       F.col("n").alias("n"))).alias("head"))
    return per_id.filter(F.col("records") >= 2).select(
        "imdb_id", "records", F.col("head.f").alias("first_file"), F.col("head.p").alias("first_position"),
        (F.col("head.n") - 1).alias("exact_copies"))


def wiki_key_case_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only by letter case, with how many records hold several of them.

    Whether a record holds another key of the same folded form is decided
    inside the record (its keys compared with each other), so only the
    per-key counts are shuffled, after a partial aggregation.
    """
    df = W.parsed(inputs.wiki_records(spark, folder))
    keys = F.map_keys(W.FIELDS)
    entries = F.transform(keys, lambda k: F.struct(
        k.alias("key"), F.lower(k).alias("folded"),
        (F.size(F.filter(keys, lambda x: F.lower(x) == F.lower(k))) > 1).alias("shared")))
    flagged = df.select(F.inline(entries))
    counts = flagged.groupBy("key", "folded").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("shared").alias("shared_records"))
    clashing = counts.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants")).filter("_variants > 1")
    return counts.join(clashing, "folded", "left_semi").select("key", "folded", "records", "shared_records")


def alias_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Alias keys of one field whose value differs from the winning key's value."""
    films = W.select_films(inputs.wiki_records(spark, folder))
    f = F.col(W.FIELDS)
    rows = []
    for target, keys in W.ALIAS_RULES.items():
        winner_key = None
        for k in keys:
            winner_key = (F.when if winner_key is None else winner_key.when)(R.has_key(f, k), F.lit(k))
        for k in keys:
            rows.append(F.struct(F.lit(W.MERGED_NAMES[target]).alias("target"), winner_key.alias("winner_key"),
                                 F.lit(k).alias("loser_key")))
    cand = films.select("source_file", "position", W.FIELDS, F.inline(F.array(*rows)))
    cand = cand.filter(F.col("winner_key").isNotNull() & (F.col("loser_key") != F.col("winner_key"))
                       & F.map_contains_key(W.FIELDS, F.col("loser_key")))
    win = F.col(W.FIELDS)[F.col("winner_key")]
    lose = F.col(W.FIELDS)[F.col("loser_key")]
    differs = ~canonical_json(win).eqNullSafe(canonical_json(lose))
    return cand.filter(differs).select("source_file", "position", "target", "winner_key", "loser_key",
                                       F.to_json(lose).alias("loser_value"))


def canonical_json(v):
    """JSON text with object keys sorted at every level, so equal values render equally."""
    return F.to_json(F.parse_json(F.to_json(v)))


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: raw records, film records and records kept by deduplication."""
    raw = inputs.wiki_records(spark, folder).withColumn("_film", W.is_film_text(F.col("record")))
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_film").alias("film_records"))
    films = W.with_imdb_id(raw.filter("_film")).select("imdb_id", "source_file", "position")
    kept = W.first_per_id(films).groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_records"))
    return per_file.join(kept, "source_file", "left").select(
        "source_file", "records", "film_records", F.coalesce("kept_records", F.lit(0)).alias("kept_records"))


def explore_wiki_records(spark: SparkSession, folder: str, sparse_key: str = "Arabic") -> DataFrame:
    """The exploration walk-through as one report: a row per step with its figure.

    Steps: records loaded, distinct raw keys, records with a director and link,
    film records, film records holding ``sparse_key``, distinct keys after
    folding alternate titles, and the first/last record ids in file order.
    """
    df = W.parsed(inputs.wiki_records(spark, folder))
    f = F.col(W.FIELDS)
    counts = df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(W.has_director_and_link(f)).alias("with_director_and_link"),
        F.count_if(W.is_film(f)).alias("film_records"),
        F.count_if(W.is_film(f) & ~J.missing(f[sparse_key])).alias("films_with_" + sparse_key),
        F.min(F.struct("source_file", "position")).alias("_first"),
        F.max(F.struct("source_file", "position")).alias("_last"),
    )
    raw_keys = df.select(F.explode(F.map_keys(W.FIELDS)).alias("k")).agg(
        F.count_distinct("k").alias("raw_keys"))
    folded = R.fold_into_object(df.filter(W.is_film(f)), W.ALT_TITLE_KEYS, W.ALT_TITLES, column=W.FIELDS)
    folded_keys = folded.select(F.explode(F.map_keys(W.FIELDS)).alias("k")).agg(
        F.count_distinct("k").alias("film_keys_after_folding"))
    steps = [
        counts.select(F.lit(1).alias("step"), F.lit("records loaded").alias("item"), F.col("records").cast("string").alias("value")),
        raw_keys.select(F.lit(2), F.lit("distinct raw keys"), F.col("raw_keys").cast("string")),
        counts.select(F.lit(3), F.lit("records with director and imdb_link"), F.col("with_director_and_link").cast("string")),
        counts.select(F.lit(4), F.lit("film records (no episode count)"), F.col("film_records").cast("string")),
        counts.select(F.lit(5), F.lit(f"film records with {sparse_key}"), F.col("films_with_" + sparse_key).cast("string")),
        folded_keys.select(F.lit(6), F.lit("film keys after folding alternate titles"), F.col("film_keys_after_folding").cast("string")),
        counts.select(F.lit(7), F.lit("first record"), F.concat_ws(":", "_first.source_file", "_first.position")),
        counts.select(F.lit(8), F.lit("last record"), F.concat_ws(":", "_last.source_file", "_last.position")),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.union(s)
    return out
