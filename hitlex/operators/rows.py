"""Generic row operators: keep-first per key, top-k, dense grids and ordering.

They share two scale rules:

* a per-key choice is an aggregate (``min`` of a struct whose leading fields
  are the sort keys), which Spark combines inside each task before the shuffle,
  so a key holding a third of all rows still sends one row per task;
* a window without partitioning is only ever applied to an input already cut
  to ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlex.session import work_root


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sum_or_zero(c) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def null_last_key(c: str) -> list[Column]:
    """Sort-key fields that order NULL after every value inside a struct."""
    return [F.col(c).isNull(), F.col(c)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] = (),
               count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` fields.

    ``order`` items are column names or Columns; NULL sorts first in struct
    order, so use :func:`null_last_key` fields where NULL must come last.  ``payload`` columns ride along unchanged; ``count_as`` adds the
    number of input rows of the key.
    """
    fields = []
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(f"_o{i}"))
        else:
            fields.append(o.alias(f"_o{i}"))
    names = []
    for c in payload:
        fields.append(F.col(c).alias(f"_p_{c}"))
        names.append(c)
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first._p_{c}").alias(c) for c in names]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def top_k(df: DataFrame, order: Sequence, k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a per-task top-k merged once), with an
    optional 1-based ``position`` column over those ``k`` rows."""
    order = _cols(order)
    head = df.orderBy(*order).limit(k)
    if position:
        head = head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return head


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    position: str) -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group before the
    shuffle as well as after it."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def dense_order(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Dense rank over ``order`` for an input already cut to a few rows."""
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(*_cols(order))))


def complete_grid(counts: DataFrame, row_key: str, col_key: str, value: str,
                  rows: DataFrame | None = None, columns: DataFrame | None = None,
                  fill: int = 0) -> DataFrame:
    """Every row key times every column value present, with ``fill`` for absent pairs.

    Row keys come from ``rows`` (default: ``counts``), column values from
    ``columns`` (default: ``counts``).  The column values (calendar years,
    periods) are a small domain; they are gathered by a scalar subquery into
    one sorted array that each row key explodes, so no cross join is planned.
    The grids here use chart years, the last four characters of a URL read as
    an integer, so the array holds at most 11,000 values whatever the data size.
    Row keys match NULL to NULL.
    """
    if columns is None:
        # The counts feed both the subquery and the join.  Adaptive execution
        # may plan the two differently and recompute the counts' whole input,
        # so they are checkpointed to the shared checkpoint folder once.
        work_root(counts.sparkSession)
        counts = counts.checkpoint()
    domain = columns if columns is not None else counts
    values = domain.agg(F.sort_array(F.collect_set(col_key))).scalar()
    keys = (rows if rows is not None else counts.select(row_key)).distinct()
    grid = keys.select(row_key, F.explode(values).alias(col_key))
    c = counts.select(F.col(row_key).alias("_rk"), F.col(col_key).alias("_ck"), F.col(value).alias("_v"))
    cond = grid[row_key].eqNullSafe(c["_rk"]) & (grid[col_key] == c["_ck"])
    return (grid.join(c, cond, "left")
            .select(row_key, col_key, F.coalesce("_v", F.lit(fill)).cast("long").alias(value)))


def consecutive_pairs(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                      payload: Column, bucket_seconds: int = 86400) -> DataFrame:
    """Each row paired with the row before it in ``(time_col, tie_col)`` order
    within ``keys``: columns ``keys``, ``prev`` and ``cur`` (structs holding the
    order fields and ``payload``); the first row of a key has no pair.

    Rows are ordered in two levels so a key with very many rows is not ordered
    in one task: within each time bucket of a key, and then across the key's
    buckets, where only each bucket's first and last row take part.
    """
    rows = df.select(*keys, F.struct(F.col(time_col).alias("t"), F.col(tie_col).alias("id"),
                                     payload.alias("p")).alias("r"),
                     F.floor(F.unix_seconds(time_col) / bucket_seconds).alias("_bucket"))
    inner_w = Window.partitionBy(*keys, "_bucket").orderBy("r.t", "r.id")
    inner = rows.select(*keys, F.lag("r").over(inner_w).alias("prev"), F.col("r").alias("cur"))
    ends = rows.groupBy(*keys, "_bucket").agg(F.min("r").alias("first"), F.max("r").alias("last"))
    outer_w = Window.partitionBy(*keys).orderBy("_bucket")
    across = ends.select(*keys, F.lag("last").over(outer_w).alias("prev"), F.col("first").alias("cur"))
    return inner.unionByName(across).filter(F.col("prev").isNotNull())


def compare_rows(written: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row ``(rows_written, rows_loaded, equal)``: whether both tables hold the same rows equally often.

    Rows of one table count up and those of the other down, so equal rows cancel out; both are
    grouped together once, after counting inside each task.
    """
    both = written.select("*", F.lit(1).alias("_up"), F.lit(0).alias("_down")).unionAll(
        loaded.select(*written.columns, F.lit(0).alias("_up"), F.lit(1).alias("_down")))
    rows = both.groupBy(*written.columns).agg(F.sum("_up").alias("_up"), F.sum("_down").alias("_down"))
    return rows.agg(F.coalesce(F.sum("_up"), F.lit(0)).cast("long").alias("rows_written"),
                    F.coalesce(F.sum("_down"), F.lit(0)).cast("long").alias("rows_loaded"),
                    F.coalesce(F.every(F.col("_up") == F.col("_down")), F.lit(True)).alias("equal"))
