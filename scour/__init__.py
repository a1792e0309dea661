"""scour: clean, profile and reconcile messy multi-source records on Spark.

The package is organised by role:

* ``scour.sources``   readers for irregular JSON records, text exports and
  fact tables, and writers for Parquet folders and JDBC tables.
* ``scour.functions`` column expressions (money, dates, durations, numbers,
  JSON values) built only from Spark's built-in functions.
* ``scour.operators`` reusable ``DataFrame -> DataFrame`` steps: record
  filters and key merging, ordered deduplication, ordinals, profiles, joins.
* ``scour.plans``     the film-catalogue job composed from those operators.
* ``scour.streaming`` incremental and streaming variants of the job.
"""

__version__ = "0.1.0"
