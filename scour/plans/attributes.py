"""Attributes of films that the movies table keeps as exported text: one row for each value, to join and filter by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.literals import entries_in_literal
from scour.plans.movies import build_movies

#: Movies columns that hold a list of entries, and the one that holds a single entry.
LISTED = ("genres", "production_companies", "production_countries", "spoken_languages")
SINGLE = "belongs_to_collection"


def attributes_of(movies: DataFrame) -> DataFrame:
    """``kaggle_id, attribute, code, name``: each entry of a film once, over all its rows.

    Null, an empty list and text of another form give no row, and neither does a list where
    a single entry belongs, or the other way round.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("text")) for c in (*LISTED, SINGLE)))
    texts = movies.filter("kaggle_id is not null").select("kaggle_id", F.inline(cells))
    opening = F.when(F.col("attribute") == SINGLE, "{").otherwise("[")
    fitting = texts.filter(F.ltrim("text").startswith(opening)).distinct()  # so that copies are parsed once
    return fitting.select("kaggle_id", "attribute", F.inline(entries_in_literal("text"))).distinct()


def film_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Genres, companies, countries, languages and collection of every film of the movies table."""
    return attributes_of(build_movies(spark, folder))
