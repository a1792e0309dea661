"""Merging encyclopedia films with metadata into the movies table, and audits of the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions import json_values as J
from scour.functions.dates import date_token, token_to_date
from scour.functions.literals import names_in_literal
from scour.functions.money import money_token, prepare_money_text, token_to_dollars
from scour.functions.numbers import epoch_seconds_to_timestamp
from scour.operators.combine import distinct_values, join_with_suffixes, left_join_on_key, pivot_counts
from scour.operators.profile import constant_columns, conversion_counts, null_profile, value_counts
from scour.operators.records import keys_match
from scour.operators.tables import fill_nulls, zero_filled
from scour.plans import inputs
from scour.plans import metadata as M
from scour.plans import ratings as RT
from scour.plans import wiki as W

SUFFIXES = ("_wiki", "_kaggle")

# The movies table: output column, and where it comes from in the joined pairs.
MOVIES_COLUMNS = (
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection", "wikipedia_url",
    "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity", "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "country", "production_companies",
    "production_countries", "distributor", "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
)
MOVIES_SCHEMA = (
    "imdb_id STRING, kaggle_id BIGINT, title STRING, original_title STRING, tagline STRING, "
    "belongs_to_collection STRING, wikipedia_url STRING, imdb_link STRING, runtime DOUBLE, budget DOUBLE, "
    "revenue DOUBLE, release_date DATE, popularity DOUBLE, vote_average DOUBLE, vote_count BIGINT, "
    "genres STRING, original_language STRING, overview STRING, spoken_languages STRING, "
    "country ARRAY<STRING>, production_companies STRING, production_countries STRING, "
    "distributor ARRAY<STRING>, producers ARRAY<STRING>, director ARRAY<STRING>, starring ARRAY<STRING>, "
    "cinematography ARRAY<STRING>, editors ARRAY<STRING>, writers ARRAY<STRING>, composers ARRAY<STRING>, "
    "based_on ARRAY<STRING>"
)
# Fields where a metadata zero is replaced by the encyclopedia value: (metadata, encyclopedia).
ZERO_FILLED = {"runtime": ("runtime", "running_time"), "budget": ("budget_kaggle", "budget_wiki"),
               "revenue": ("revenue", "box_office")}
# Fields both sources hold, where the metadata value is taken as it is.
TAKEN_FROM_METADATA = {"title": "title_kaggle", "release_date": "release_date_kaggle",
                       "production_companies": "production_companies_kaggle"}
RENAMED = {"wikipedia_url": "url"}

RATING_PREFIX = "rating_"


def matched_pairs(films: DataFrame, meta: DataFrame) -> DataFrame:
    """Inner join on equal non-null imdb_id; clashing names get _wiki / _kaggle."""
    return join_with_suffixes(films, meta, "imdb_id", SUFFIXES)


def reconcile(pairs: DataFrame) -> DataFrame:
    """The 31 movies columns from joined pairs, by the fixed conflict rules."""
    cols = []
    for name in MOVIES_COLUMNS:
        if name in ZERO_FILLED:
            meta_col, wiki_col = ZERO_FILLED[name]
            cols.append(zero_filled(F.col(meta_col), F.col(wiki_col)).cast("double").alias(name))
        elif name in TAKEN_FROM_METADATA:
            cols.append(F.col(TAKEN_FROM_METADATA[name]).alias(name))
        elif name in RENAMED:
            cols.append(F.col(RENAMED[name]).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return pairs.select(*cols)


def merged_movies(films: DataFrame, meta: DataFrame) -> DataFrame:
    return reconcile(matched_pairs(films, meta))


def enriched_movies(movies: DataFrame, ratings: DataFrame, rating_values=None) -> DataFrame:
    """Movies with one zero-filled count column per observed rating value ('rating_4.0')."""
    counts = RT.rating_counts(ratings)
    if rating_values is None:  # from the plain column, so that nothing has to be counted to list them
        rating_values = distinct_values(ratings.filter("movieId is not null"), "rating")
    wide = pivot_counts(counts, "movieId", "rating", "count", values=rating_values, prefix=RATING_PREFIX)
    value_cols = [c for c in wide.columns if c != "movieId"]
    joined = left_join_on_key(movies, wide, "kaggle_id", "movieId")
    return fill_nulls(joined, value_cols, 0)


def fill_audit(pairs: DataFrame) -> DataFrame:
    """Per zero-filled field: rows keeping the metadata value, filled from the encyclopedia, or ending NULL."""
    parts = []
    for name, (meta_col, wiki_col) in ZERO_FILLED.items():
        m, w = F.col(meta_col), F.col(wiki_col)
        parts.append(pairs.agg(
            F.lit(name).alias("field"),
            F.count_if(m.isNotNull() & (m != 0)).alias("kept_metadata"),
            F.count_if((m == 0) & w.isNotNull()).alias("filled_from_wiki"),
            F.count_if((m == 0) & w.isNull()).alias("zero_to_null"),
            F.count_if(m.isNull()).alias("null_metadata"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_genres(movies: DataFrame) -> DataFrame:
    """(movieId, genre) of every film with a kaggle_id: each genre of any of its rows once, or one null."""
    films = movies.filter(F.col("kaggle_id").isNotNull())
    named = films.select("genres").distinct().select("genres", names_in_literal("genres").alias("names"))
    each = films.join(named, "genres", "left").select(F.col("kaggle_id").alias("movieId"), F.explode_outer("names").alias("genre"))
    return each.groupBy("movieId").agg(F.collect_set("genre").alias("genres")).select("movieId", F.explode_outer("genres").alias("genre"))


def genre_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, rating, count, films): ratings of each value given to films of each genre.

    Ratings are counted per film before they meet its genres, so the join sees one
    row for each film and rating value however many ratings there are.
    """
    per_film = RT.rating_counts(ratings).filter(F.col("count") > 0)
    return per_film.join(film_genres(movies), "movieId").groupBy("genre", "rating").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("films"))


# Jobs taking (spark, folder).

def _films(spark: SparkSession, folder: str) -> DataFrame:
    return W.clean_films(inputs.wiki_records(spark, folder))


def _meta(spark: SparkSession, folder: str) -> DataFrame:
    return M.clean_metadata(inputs.film_metadata(spark, folder))


def wiki_metadata_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned film paired with every metadata row of its IMDb id, with competing fields."""
    pairs = matched_pairs(_films(spark, folder), _meta(spark, folder))
    return pairs.select("imdb_id", "source_file", "position", "kaggle_id", "title_wiki", "title_kaggle",
                        "budget_wiki", "budget_kaggle", "release_date_wiki", "release_date_kaggle")


def build_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 31-column movies table."""
    return merged_movies(_films(spark, folder), _meta(spark, folder))


def movies_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Movies plus zero-filled rating counts per observed rating value."""
    return enriched_movies(build_movies(spark, folder), inputs.user_ratings(spark, folder))


def genre_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The rating histogram of every genre of the movies table; films without one fall under null."""
    return genre_counts(build_movies(spark, folder), inputs.user_ratings(spark, folder))


def reconciliation_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the zero-fill rule resolved runtime, budget and revenue across the merged rows."""
    return fill_audit(matched_pairs(_films(spark, folder), _meta(spark, folder)))


def movies_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per movies column against its row count."""
    return null_profile(build_movies(spark, folder), with_kept=False)


def movies_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and rank of every value in every movies column, nulls and lists included."""
    return value_counts(build_movies(spark, folder)).select("column_name", "value", "count", "rank")


def movies_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Movies columns holding a single value (null counting as a value); nothing is dropped."""
    return constant_columns(build_movies(spark, folder))


def unmatched_wiki_films(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned films no kept metadata row matches by IMDb id."""
    films = _films(spark, folder)
    ids = _meta(spark, folder).select("imdb_id").filter(F.col("imdb_id").isNotNull())
    return films.join(ids, "imdb_id", "left_anti").select("imdb_id", "source_file", "position", "title", "url")


def wiki_record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record's end: the rule that dropped it, the record it lost to, or its rows in the movies table."""
    records = inputs.wiki_records(spark, folder)
    keys = F.json_object_keys("record")
    dropped = (F.when(~keys_match(keys, any_of=W.DIRECTOR_KEYS), "no_director")
               .when(~keys_match(keys, all_of=(W.LINK_KEY,)), "no_imdb_link")
               .when(~keys_match(keys, none_of=(W.EPISODES_KEY,)), "series"))
    judged = W.with_imdb_id(records).select("source_file", "position", "imdb_id", dropped.alias("_dropped"))
    first = W.first_film_records(records).select(
        F.col("imdb_id").alias("_id"), F.col("source_file").alias("_file"), F.col("position").alias("_position"))
    rows = matched_pairs(_films(spark, folder), _meta(spark, folder)).groupBy("source_file", "position").agg(
        F.count(F.lit(1)).alias("_rows"))
    traced = judged.join(first, F.col("_dropped").isNull() & F.col("imdb_id").eqNullSafe(F.col("_id")), "left") \
        .join(rows, ["source_file", "position"], "left")
    lost = F.col("_dropped").isNull() & ((F.col("_file") != F.col("source_file")) | (F.col("_position") != F.col("position")))
    return traced.select(
        "source_file", "position", "imdb_id",
        F.coalesce("_dropped", F.when(lost, "duplicate").when(F.col("_rows").isNull(), "unmatched").otherwise("loaded"))
        .alias("outcome"),
        F.when(lost, F.col("_file")).alias("kept_file"), F.when(lost, F.col("_position")).alias("kept_position"),
        F.coalesce("_rows", F.lit(0)).alias("movies_rows"))


def unmatched_metadata_films(spark: SparkSession, folder: str) -> DataFrame:
    """Kept metadata rows whose IMDb id matches no cleaned film."""
    meta = _meta(spark, folder)
    ids = _films(spark, folder).select("imdb_id").filter(F.col("imdb_id").isNotNull())
    return meta.join(ids, "imdb_id", "left_anti").select("kaggle_id", "imdb_id", "title", "release_date")


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per film id absent from the movies table: its ratings and whether the metadata knows it."""
    ratings = inputs.user_ratings(spark, folder).filter(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    per_film = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    in_movies = build_movies(spark, folder).select(F.col("kaggle_id").alias("movieId")) \
        .filter(F.col("movieId").isNotNull()).distinct()
    known = _meta(spark, folder).select(F.col("kaggle_id").alias("movieId")) \
        .filter(F.col("movieId").isNotNull()).distinct().withColumn("in_metadata", F.lit(True))
    orphans = per_film.join(in_movies, "movieId", "left_anti")
    return orphans.join(known, "movieId", "left").select(
        "movieId", "ratings", F.coalesce("in_metadata", F.lit(False)).alias("in_metadata"))


def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the three inputs."""
    parts = [
        inputs.wiki_records(spark, folder).agg(F.lit(inputs.WIKI).alias("source"), F.count(F.lit(1)).alias("rows")),
        inputs.film_metadata(spark, folder).agg(F.lit(inputs.METADATA), F.count(F.lit(1))),
        inputs.user_ratings(spark, folder).agg(F.lit(inputs.RATINGS), F.count(F.lit(1))),
    ]
    return parts[0].union(parts[1]).union(parts[2])


def wiki_conversion_counts(films: DataFrame, kept: set[str]) -> DataFrame:
    """Present tokens and failed conversions of the encyclopedia money and date fields.

    A field pruned as sparse has no tokens; a text without an accepted shape is
    not a failure, only a token that does not read as a value is.
    """
    def text(key):
        return J.flatten_text(F.col(W.FIELDS)[key]) if key in kept else F.lit(None).cast("string")

    box = money_token(prepare_money_text(text(W.BOX_OFFICE)))
    bud = money_token(prepare_money_text(text(W.BUDGET), citations=True))
    rel = date_token(text(W.RELEASE_DATE))
    return conversion_counts(films, [
        ("box_office", box, token_to_dollars(box)),
        ("budget", bud, token_to_dollars(bud)),
        ("release_date", rel, token_to_date(rel)),
    ], inputs.WIKI)


def ratings_conversion_counts(ratings: DataFrame) -> DataFrame:
    """Present timestamps and those outside the representable timestamp range."""
    ts = F.col("timestamp")
    return conversion_counts(ratings, [("timestamp", ts, epoch_seconds_to_timestamp(ts))], inputs.RATINGS)


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per converted column of the three sources: present values and failed conversions."""
    films = W.deduplicated_films(inputs.wiki_records(spark, folder))
    kept = W.kept_fields(films)
    meta = M.conversion_report(M.kept_rows(inputs.film_metadata(spark, folder)))
    return meta.unionByName(ratings_conversion_counts(inputs.user_ratings(spark, folder))) \
        .unionByName(wiki_conversion_counts(films, kept))
