"""Reproducible sampling that does not depend on partitioning.

Every draw is a hash of (seed, key), so the same seed picks the same rows
whatever the number of partitions or executors, and a lost task recomputes the
same draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import is_closed
from ticketscope.operators.numbering import number_rows
from ticketscope.sources.storage import checkpoint_root

_SCALE = 1 << 62
# Copies of a row that are drawn from one array.
DRAW_BLOCK = 10_000


def uniform_draw(seed: int, tag: str, *keys: str | Column) -> Column:
    """A number in [0, 1) determined by (seed, tag, keys): a hash, not a random generator."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def integer_draw(seed: int, tag: str, *keys: str | Column) -> Column:
    """A non-negative 62-bit integer determined by (seed, tag, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(_SCALE))


class NotEnoughRows(ValueError):
    """Raised when an exact sample asks for more rows than exist."""


def sample_exact(df: DataFrame, key: str, rows: int, seed: int, out: str | None = None) -> DataFrame:
    """Exactly ``rows`` distinct values of ``key``, uniformly without replacement.

    Candidates are ordered by a hash draw (ties by key) and the first ``rows``
    are kept.  Draws are uniform, so only candidates whose draw falls below a
    threshold a little above the ``rows``-th expected draw are numbered; if that
    pre-filter ever keeps fewer than ``rows`` candidates, all of them are
    numbered instead.  Either way the result is exactly the ``rows`` smallest
    draws.  ``out`` optionally names a column holding the 1-based position in
    the draw order.
    """
    checkpoint_root(df.sparkSession)
    candidates = df.where(F.col(key).isNotNull()).select(key).distinct()
    drawn = candidates.withColumn("_draw", integer_draw(seed, "sample", key)).checkpoint(eager=True)
    available = drawn.count()
    if available < rows:
        raise NotEnoughRows(f"asked for {rows} rows of {key} but only {available} exist")
    share = min(1.0, (rows + 6 * (rows ** 0.5) + 100) / max(available, 1))
    pool = drawn.where(F.col("_draw") < F.lit(int(share * _SCALE))) if share < 1.0 else drawn
    if share < 1.0 and pool.count() < rows:
        pool = drawn
    numbered = number_rows(pool, [F.col("_draw").asc(), F.col(key).asc()], out="_draw_rank")
    kept = numbered.where(F.col("_draw_rank") <= rows)
    cols = [key] + ([F.col("_draw_rank").alias(out)] if out else [])
    return kept.select(*cols)


def sample_closed_tickets(tickets: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct Closed ticket ids, each equally likely; repeats do not raise a ticket's chance."""
    return sample_exact(tickets.where(is_closed()), "ticket_id", n, seed)


def sampled_mean_estimate(feedback: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Mean rating estimated from a Bernoulli sample of valid ratings, with a 95% confidence interval.

    Every row has a draw of its own: rows that agree in id and rating are counted and then
    drawn by their number, in blocks, so repeated rows enter the sample independently.
    """
    population = feedback.where(F.col("rating").between(1, 5)).select("feedback_id", "rating")
    counted = population.groupBy("feedback_id", "rating").agg(F.count(F.lit(1)).alias("_copies"))
    last = F.col("_copies") - 1
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor(last / DRAW_BLOCK))))
    start = F.col("_block") * DRAW_BLOCK
    rows = blocks.withColumn("_copy", F.explode(F.sequence(start, F.least(last, start + DRAW_BLOCK - 1))))
    flagged = rows.withColumn("_in", uniform_draw(seed, "bernoulli", "feedback_id", "rating", "_copy") < F.lit(fraction))
    stats = flagged.agg(
        F.count(F.lit(1)).alias("population_rows"),
        F.count(F.when(F.col("_in"), 1)).alias("sample_rows"),
        F.avg(F.when(F.col("_in"), F.col("rating"))).alias("est_avg_csat"),
        F.stddev_samp(F.when(F.col("_in"), F.col("rating"))).alias("_s"),
    )
    half = F.lit(1.96) * F.col("_s") / F.sqrt(F.col("sample_rows"))
    return stats.select(
        "population_rows", "sample_rows", "est_avg_csat",
        (F.col("est_avg_csat") - half).alias("ci_low"),
        (F.col("est_avg_csat") + half).alias("ci_high"),
    )
