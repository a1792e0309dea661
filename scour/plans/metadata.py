"""The metadata export: keep non-adult rows, type them, and report what failed to convert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.dates import strict_date
from scour.functions.numbers import decimal_text, flag_equals, integer_text, strict, whole_number_text
from scour.operators.profile import approx_distinct, conversion_counts, null_profile
from scour.plans import inputs
from scour.sources.sinks import default_target, read_table, write_table
from scour.sources.tables import METADATA_COLUMNS

FAILURES_TABLE = "metadata_conversion_failures"
QUARANTINE_TABLE = "metadata_quarantine"
KEEP_FLAG = ("adult", "False")
DROP_FLAG = ("adult", "True")

# Typed columns and the conversion each takes.
CONVERSIONS = {
    "id": integer_text,
    "budget": integer_text,
    "popularity": decimal_text,
    "release_date": strict_date,
    "runtime": decimal_text,
    "revenue": decimal_text,
    "vote_average": decimal_text,
    "vote_count": whole_number_text,
}
CLEAN_COLUMNS = (
    "kaggle_id", "imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "budget", "runtime",
    "revenue", "release_date", "popularity", "vote_average", "vote_count", "video", "genres",
    "original_language", "overview", "spoken_languages", "production_companies", "production_countries",
    "homepage", "poster_path", "status",
)


def kept_rows(meta: DataFrame) -> DataFrame:
    """Rows whose adult text is exactly 'False'; repeated rows stay."""
    return meta.filter(F.col(KEEP_FLAG[0]) == F.lit(KEEP_FLAG[1]))


def quarantined_rows(meta: DataFrame) -> DataFrame:
    """Rows whose adult text is neither exactly 'True' nor exactly 'False' (NULL included)."""
    flag = F.col(KEEP_FLAG[0])
    return meta.filter(flag.isNull() | ~flag.isin(F.lit(KEEP_FLAG[1]), F.lit(DROP_FLAG[1])))


def converted(name: str) -> Column:
    return CONVERSIONS[name](F.col(name))


def typed_metadata(kept: DataFrame, strict_mode: bool = False) -> DataFrame:
    """Typed columns of kept rows; text that does not convert becomes NULL.

    With ``strict_mode`` a present value that does not convert fails the job instead.
    """
    def conv(c):
        return strict(F.col(c), converted(c), c) if strict_mode else converted(c)

    typed = {
        "kaggle_id": conv("id"),
        "video": flag_equals(F.col("video"), "True"),
        **{c: conv(c) for c in CONVERSIONS if c != "id"},
    }
    return kept.select(*[(typed[c] if c in typed else F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def clean_metadata(meta: DataFrame, strict_mode: bool = False) -> DataFrame:
    """Kept rows, typed."""
    return typed_metadata(kept_rows(meta), strict_mode)


def conversion_report(kept: DataFrame) -> DataFrame:
    """Per converted column: present texts and those that failed to convert."""
    return conversion_counts(kept, [(c, F.col(c), converted(c)) for c in CONVERSIONS], "film_metadata")


def failed_cells(kept: DataFrame) -> DataFrame:
    """One row per kept row and converted column whose present text failed to convert."""
    cells = F.array(*[
        F.when(F.col(c).isNotNull() & converted(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in CONVERSIONS
    ])
    return kept.select("imdb_id", "id", F.explode(F.filter(cells, lambda e: e.isNotNull())).alias("cell")) \
        .select("imdb_id", "id", "cell.column_name", "cell.raw_value")


# Jobs taking (spark, folder).

def clean_film_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Non-adult metadata rows with typed flag, number and date columns."""
    return clean_metadata(inputs.film_metadata(spark, folder))


def metadata_quarantine(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Store rows whose adult flag is neither 'True' nor 'False', with all raw fields; returns the stored table."""
    target = target or default_target(spark, folder, "film_metadata")
    write_table(quarantined_rows(inputs.film_metadata(spark, folder)).select(*METADATA_COLUMNS), target, QUARANTINE_TABLE)
    return read_table(spark, target, QUARANTINE_TABLE)


def conversion_failures(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Store every kept metadata cell whose text fails to convert, with its raw text; returns the stored table."""
    target = target or default_target(spark, folder, "film_metadata")
    write_table(failed_cells(kept_rows(inputs.film_metadata(spark, folder))), target, FAILURES_TABLE)
    return read_table(spark, target, FAILURES_TABLE)


def metadata_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the raw metadata against its row count."""
    return null_profile(inputs.film_metadata(spark, folder))


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nulls and estimated distinct non-null values per metadata column."""
    return approx_distinct(inputs.film_metadata(spark, folder))


def metadata_repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IMDb ids on more than one kept metadata row, with how many distinct catalogue ids claim them."""
    kept = clean_film_metadata(spark, folder).filter(F.col("imdb_id").isNotNull())
    return kept.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("kaggle_id").alias("distinct_kaggle_ids")
    ).filter(F.col("rows") >= 2)
