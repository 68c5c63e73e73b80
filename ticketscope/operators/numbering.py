"""Consecutive row numbers in a fixed order, computed without a single-task window.

``row_number() OVER (ORDER BY ...)`` moves every row to one task.  Here the
rows are range-partitioned on the order key and sorted inside each partition;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits).  Per-partition row counts, one small row per partition, give
each partition's offset.  The result depends only on the order, not on how the
input was partitioned.  The order must be total (ties would be numbered in an
arbitrary order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.sources.storage import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_number", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = start, start + 1, ... following ``order``, with no gaps or repeats."""
    checkpoint_root(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
    ).drop("_mid")
    # Cut the lineage so the two uses below see the same partitioning and positions.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded, tiny table.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_part", "_pos", "_offset")
