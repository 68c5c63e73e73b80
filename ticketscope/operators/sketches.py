"""Approximate answers in one pass: quantiles, distinct counts and heavy hitters.

Quantiles and distinct counts use Spark's built-in mergeable sketches
(``percentile_approx`` is a Greenwald-Khanna summary, ``approx_count_distinct``
is HyperLogLog++, ``approx_top_k`` a frequent-items sketch); each task builds a small summary and only the summaries are
shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import is_closed, month_of

# percentile_approx accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def approx_resolution_percentiles(tickets: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Closed resolution hours per priority."""
    closed = tickets.where(is_closed() & F.col("resolution_hours").isNotNull())
    q = F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = closed.groupBy("priority").agg(F.count(F.lit(1)).alias("closed_with_hours"), q.alias("_q"))
    return g.select(
        "priority", "closed_with_hours",
        F.col("_q")[0].cast("int").alias("p50_hours"),
        F.col("_q")[1].cast("int").alias("p90_hours"),
        F.col("_q")[2].cast("int").alias("p99_hours"),
    ).orderBy(F.col("priority").asc_nulls_first())


def approx_distinct_customers_by_month(tickets: DataFrame) -> DataFrame:
    """Ticket rows and an estimate of distinct customers per creation month."""
    g = tickets.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("active_customers"),
    )
    return g.orderBy(F.col("month").asc_nulls_first())


def heavy_customers(tickets: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Customers raising at least a share ``phi`` of the tickets that name a customer.

    One scan builds a frequent-items sketch in every task, and only the sketches
    meet.  A sketch that tracks n customers is off by at most 3.5 / n of all
    tickets, so n follows from ``eps``.  Customers are kept from ``phi - eps / 2`` on with
    half that error either way: none at or above ``phi`` is missed, none below
    ``phi - eps`` is named.
    """
    tracked = math.ceil(7 / eps)
    most = min(tracked, math.ceil(1 / (phi - eps)) + 1)
    found = tickets.where(F.col("customer_id").isNotNull()).agg(
        F.expr(f"approx_top_k(customer_id, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_all"))
    scored = found.select(F.explode("_top").alias("_one"), "_all").select(
        F.col("_one.item").alias("customer_id"), F.col("_one.count").alias("est_tickets"),
        (F.col("_one.count") / F.col("_all")).alias("est_share"))
    return scored.where(F.col("est_share") >= F.lit(phi - eps / 2)).orderBy(F.col("est_tickets").desc(), "customer_id")
