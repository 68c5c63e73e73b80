"""Ranks, top-k and ordering helpers that stay distributed.

``rank`` over a whole table is an unpartitioned window: Spark moves every row
to one task.  The ranks here are computed on the table of distinct values
instead: a group's rank is one plus the number of groups with a larger value,
which only needs the count of groups per value.  That table has one row per
distinct value (a few thousand resolved counts, not millions of engineers), and
it is joined back on the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL team is a team)."""
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lhs.join(rhs, cond, "inner")
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns],
                         *[F.col(f"_r.{c}") for c in right.columns if c not in keys])


def rank_desc(df: DataFrame, value: str, out: str, partition: Sequence[str] = (),
              dense: bool = False) -> DataFrame:
    """Add ``out``: rank by ``value`` descending within ``partition`` (NULL partitions form one).

    ``dense=False`` gives SQL ``RANK`` (ties share a rank and leave gaps),
    ``dense=True`` gives ``DENSE_RANK``.
    """
    part = list(partition)
    freq = df.groupBy(*part, value).agg(F.count(F.lit(1)).alias("_groups"))
    order = Window.partitionBy(*part).orderBy(F.col(value).desc())
    if dense:
        ranked = freq.withColumn(out, F.row_number().over(order).cast("bigint"))
    else:
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        ranked = freq.withColumn(
            out, (F.lit(1) + F.coalesce(F.sum("_groups").over(before), F.lit(0))).cast("bigint"))
    return _null_safe_join(df, ranked.drop("_groups"), [*part, value])


def asc_nulls_first(*cols: str | Column) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Sort and keep the first ``k`` rows (all rows when ``k`` is None).

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each task
    keeps only its own best ``k`` rows before they are merged.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
