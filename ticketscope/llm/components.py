"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.sources.storage import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node, root.

    ``links`` has two columns a and b of one orderable type, in any direction and
    with repeats.  Every round hangs a node's neighbours on the smallest node it
    knows, first the larger neighbours, then the smaller ones, until only stars
    remain; the number of rounds grows with the logarithm of the longest chain.
    A round aggregates before it joins, and its links are written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        # `larger` holds (neighbour, smallest known); its first column is always the larger one.
        larger = larger.union(now.join(least, "a").select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
