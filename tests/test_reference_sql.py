"""Each query that has reference SQL beside its code gives the same rows in DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from scour.plans import metadata, movies, ratings, wiki_jobs

from tests.helpers import assert_same_rows

SQL_DIR = Path(metadata.__file__).parent / "sql"
MODULES = (wiki_jobs, metadata, ratings, movies)
TABLES = ("wiki_records", "film_metadata", "user_ratings")


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", sorted(p.name for p in SQL_DIR.glob("*.sql")))
def test_query_matches_reference_sql(spark, data_root, folder_name, sql_file):
    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql((SQL_DIR / sql_file).read_text())
    cols = rel.columns
    want = [dict(zip(cols, r)) for r in rel.fetchall()]
    df = _job(sql_file[:-4])(spark, folder)
    assert df.columns == cols
    assert_same_rows(df.collect(), want, cols)
