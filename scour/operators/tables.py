"""Table operators: ordinals, ordered deduplication, positional slices, column edits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.session import fresh_work_path


#: Positions of a file that are numbered together.
RANGE_ROWS = 1_000_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_row_index(df: DataFrame, name: str = "index", start: int = 0) -> DataFrame:
    """Number all rows from ``start`` on, each number once, in the order in which they are written.

    The rows are written to the work folder first. A row's number is then its
    place in its file plus the rows of earlier files, so it no longer depends on
    how a plan would deal the rows out if it ran again.
    """
    path = fresh_work_path(df.sparkSession, "numbered")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    offsets = file_offsets(stored, "_file").select("_file", "_offset")
    return stored.join(F.broadcast(offsets), "_file").select(
        *[quoted(c) for c in df.columns], (F.col("_offset") + F.col("_row") + F.lit(start)).alias(name))


def with_global_ordinal(df: DataFrame, order: Sequence, name: str = "ordinal", start: int = 0,
                        partitions: int | None = None) -> DataFrame:
    """Add the 0-based (or ``start``-based) place of each row in ``order``.

    The rows are range-partitioned, sorted within partitions and written once;
    the files' row counts (one row per partition, broadcast) supply the offsets.
    No step holds more than one range partition, so a table of any size is
    numbered without a single-partition window. Ties are numbered in an
    arbitrary order.
    """
    order = _cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_row_index(df.repartitionByRange(n, *order).sortWithinPartitions(*order), name, start)


def with_group_rank(df: DataFrame, group: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """1-based place of each row within its group by ``order``, for groups of any size.

    A global ordinal over (group, order) minus the first ordinal of the group;
    the per-group minimum is an aggregate, so a huge group never sits in one task.
    These minima are written first. Their size is then known when the join is planned,
    so those of few groups are broadcast and the rows are not shuffled by group.
    """
    ranked = with_global_ordinal(df, [*_cols(group), *_cols(order)], name="_g")
    path = fresh_work_path(df.sparkSession, "first_places")
    ranked.groupBy(*group).agg(F.min("_g").alias("_first")).write.parquet(path)
    firsts = df.sparkSession.read.parquet(path)
    return ranked.join(firsts, list(group)).select(
        *df.columns, (F.col("_g") - F.col("_first") + 1).cast("int").alias(name)
    )


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; NULL keys form one group.

    A grouped ``min_by`` that Spark pre-aggregates inside each task before the
    shuffle, so a key holding a large share of the rows costs one partial row
    per task, not one task holding the whole group. ``order_by`` columns must
    be non-null and identify a row; other columns may be of any type.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[quoted(c) for c in rest]), F.struct(*[quoted(c) for c in order_by]))
    out = df.groupBy(*[quoted(k) for k in keys]).agg(first.alias("_first"))
    return out.select(*[quoted(k) for k in keys], "_first.*").select(*[quoted(c) for c in df.columns])


def file_offsets(df: DataFrame, *keys: str) -> DataFrame:
    """Per file, or part of a file: its row count and the number of rows before it, in the order of ``keys``.

    One row per part; the running sum is a window over that small table.
    """
    per_part = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_part.select(
        *keys, "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )


def with_file_ordinal(df: DataFrame, file_col: str, pos_col: str, name: str = "ordinal",
                      start: int | None = None, stop: int | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """0-based place of each row in file order (file, then position).

    Files are cut into ranges of ``range_rows`` positions. Rows are numbered inside their
    own range and shifted by the rows before it, so a huge file is numbered by many tasks.
    With ``start``/``stop`` only ranges overlapping that half-open stretch are numbered and
    only rows inside it are returned.
    """
    cut = df.withColumn("_range", F.floor(F.col(pos_col) / range_rows))
    offs = file_offsets(cut, file_col, "_range")
    if start is not None:
        offs = offs.filter((F.col("_offset") + F.col("_n") > start))
    if stop is not None:
        offs = offs.filter(F.col("_offset") < stop)
    joined = cut.join(offs.select(file_col, "_range", "_offset"), [file_col, "_range"])
    within = F.row_number().over(Window.partitionBy(file_col, "_range").orderBy(pos_col)) - 1
    out = joined.select(*df.columns, (F.col("_offset") + within).alias(name))
    if start is not None:
        out = out.filter(F.col(name) >= start)
    if stop is not None:
        out = out.filter(F.col(name) < stop)
    return out


def head_rows(df: DataFrame, order: Sequence, n: int = 5, name: str = "ordinal") -> DataFrame:
    """First ``n`` rows in ``order`` with their 0-based ordinal (a top-k, not a full sort)."""
    top = df.orderBy(*_cols(order)).limit(n)
    return top.select((F.row_number().over(Window.orderBy(*_cols(order))) - 1).cast("bigint").alias(name), *df.columns)


def tail_rows(df: DataFrame, order: Sequence, n: int = 5, name: str = "ordinal") -> DataFrame:
    """Last ``n`` rows in ``order``, in that order, with their ordinal over the whole table."""
    total = df.count()
    desc = [c.desc() for c in _cols(order)]
    top = df.orderBy(*desc).limit(n)
    back = F.row_number().over(Window.orderBy(*desc))
    return top.select((F.lit(total) - back).cast("bigint").alias(name), *df.columns).orderBy(name)


def slice_rows(df: DataFrame, file_col: str, pos_col: str, start: int, stop: int,
               name: str = "ordinal") -> DataFrame:
    """Rows whose 0-based place in file order lies in ``[start, stop)``."""
    return with_file_ordinal(df, file_col, pos_col, name=name, start=start, stop=stop).select(
        name, *df.columns
    )


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` has a value; a JSON null in a variant column counts as missing."""
    c = quoted(column)
    if df.schema[column].dataType.typeName() == "variant":
        return df.filter(c.isNotNull() & ~F.is_variant_null(c))
    return df.filter(c.isNotNull())


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly; NULL and other values go."""
    return df.filter(quoted(column) == F.lit(value))


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop`` a missing name is an error."""
    require_columns(df, cols)
    return df.drop(*cols)


def quoted(name: str) -> Column:
    """Column reference for a name with dots or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in this order; names are taken literally."""
    require_columns(df, cols)
    return df.select(*[quoted(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping; every source name must exist."""
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def prefix_columns(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    """Rename each of ``cols`` to ``prefix + name``."""
    return rename_columns(df, {c: prefix + c for c in cols})


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Set NULLs to ``value`` in the chosen columns only."""
    require_columns(df, cols)
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(value)) for c in cols})


def zero_filled(target: Column, source: Column) -> Column:
    """``source`` where ``target`` is exactly 0, else ``target`` (NULL stays NULL)."""
    return F.when(target == 0, source).otherwise(target)


def fill_zero_from(df: DataFrame, target: str, source: str) -> DataFrame:
    """Replace zeros of ``target`` by ``source``, then drop ``source``."""
    require_columns(df, [target, source])
    return df.withColumn(target, zero_filled(F.col(target), F.col(source))).drop(source)
