"""The film-catalogue job and its inspection queries, composed from ``scour.operators``.

Each public function named after a job takes ``(spark, folder)`` where
``folder`` holds the inputs as ``wiki_records.parquet``,
``film_metadata.parquet`` and ``user_ratings.parquet``, and returns a DataFrame.
The lower-level functions take and return DataFrames, so they can be applied
to inputs from any source.
"""
