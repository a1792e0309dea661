"""Film records whose IMDb id is missing or leads to another film, and the film that their title and year lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions import json_values as J
from scour.operators.records import keys_match
from scour.plans import inputs
from scour.plans import metadata as M
from scour.plans import wiki as W

NO_ID, OTHER_FILM = "no_id", "other_film"


def title_key(title: Column) -> Column:
    """What equal titles have in common: lower case, and single spaces for any white space, none outside."""
    return F.trim(F.regexp_replace(F.lower(title), r"\p{IsWhite_Space}+", " "))


def titled_films(records: DataFrame) -> DataFrame:
    """``source_file, position, imdb_id, title, year`` of film records, with or without a link to IMDb."""
    films = records.filter(keys_match(F.json_object_keys("record"), any_of=W.DIRECTOR_KEYS, none_of=(W.EPISODES_KEY,)))
    fields = films.select(*W.ORDER, F.from_json("record", f"struct<{W.LINK_KEY}: variant, title: variant, year: variant>").alias("_f"))
    year = F.col("_f.year")
    return fields.select(
        *W.ORDER, W.imdb_id(J.as_string(F.col(f"_f.{W.LINK_KEY}"))).alias("imdb_id"), J.as_string(F.col("_f.title")).alias("title"),
        F.when(F.schema_of_variant(year) == "BIGINT", F.try_variant_get(year, "$", "bigint")).alias("year"))


def relinked(films: DataFrame, meta: DataFrame) -> DataFrame:
    """Films with a problem, how many metadata films have their title and year, and which one if it is the only one.

    An id leads to another film if every metadata row that has it differs in both title and
    year. That is asked of the distinct ids, titles and years of the metadata, one join for
    each question, so that an id with very many rows on both sides never multiplies.
    """
    known = meta.select("imdb_id", "kaggle_id", title_key(F.col("title")).alias("_title"), F.year("release_date").cast("bigint").alias("_year"))
    of_id = known.filter("imdb_id is not null")
    ids = of_id.groupBy("imdb_id").agg(F.bool_and(F.col("_title").isNotNull() & F.col("_year").isNotNull()).alias("_complete"))
    titles = of_id.select("imdb_id", "_title").distinct().withColumn("_same_title", F.lit(True))
    years = of_id.select("imdb_id", "_year").distinct().withColumn("_same_year", F.lit(True))
    named = known.filter("_title is not null and _year is not null and kaggle_id is not null").groupBy("_title", "_year").agg(
        F.count_distinct("kaggle_id").alias("candidates"), F.min("kaggle_id").alias("_only"))

    judged = films.withColumns({"_title": title_key(F.col("title")), "_year": F.col("year")}) \
        .join(ids, "imdb_id", "left").join(titles, ["imdb_id", "_title"], "left").join(years, ["imdb_id", "_year"], "left")
    elsewhere = F.col("_complete") & F.col("_title").isNotNull() & F.col("_year").isNotNull() & F.col("_same_title").isNull() & F.col("_same_year").isNull()
    problem = F.when(F.col("imdb_id").isNull(), NO_ID).when(elsewhere, OTHER_FILM)
    return judged.withColumn("problem", problem).filter("problem is not null").join(named, ["_title", "_year"], "left").select(
        *W.ORDER, "problem", "imdb_id", "title", "year", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("kaggle_id"))


def relink_films(spark: SparkSession, folder: str) -> DataFrame:
    """Film records that the load drops or merges wrongly for their IMDb id, linked by title and year where one film has both."""
    return relinked(titled_films(inputs.wiki_records(spark, folder)), M.clean_film_metadata(spark, folder))
