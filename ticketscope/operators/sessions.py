"""Bursts of tickets from one customer: gap-based sessions over creation dates.

Rows on the same day never split a burst (their gap is 0), so tickets are first
reduced to one row per (customer, day) with a map-side aggregate.  A customer
then has at most one row per calendar day, so the per-customer window that
finds burst boundaries is bounded by the calendar, however many tickets the
largest account raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_incident_bursts(tickets: DataFrame, gap_days: int = 7, min_tickets: int = 5) -> DataFrame:
    """Bursts of at least ``min_tickets`` rows where consecutive created dates are at most ``gap_days`` apart."""
    rows = tickets.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull())
    daily = rows.groupBy("customer_id", "created_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("root_cause").alias("_causes"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("created_date")
    gap = F.datediff(F.col("created_date"), F.lag("created_date").over(by_day))
    starts = daily.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = starts.withColumn("_burst", F.sum("_start").over(upto))
    bursts = labelled.groupBy("customer_id", "_burst").agg(
        F.min("created_date").alias("burst_start"),
        F.max("created_date").alias("burst_end"),
        F.sum("_n").alias("ticket_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_causes")))).cast("bigint").alias("distinct_causes"),
    )
    return bursts.where(F.col("ticket_count") >= min_tickets).select(
        "customer_id", "burst_start", "burst_end", "ticket_count", "distinct_causes"
    )
