"""How long customers wait: by the clock for a response and a solution, and in a curve that counts open tickets too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import CLOSED, count_when, is_closed, is_unresolved
from ticketscope.operators.ranking import asc_nulls_first
from ticketscope.operators.rollup import each_ticket_once
from ticketscope.sources.tables import SupportTables


def resolution_time_curve(m: SupportTables) -> DataFrame:
    """Share of tickets still unresolved after so many hours, per priority.

    Tickets that still wait count for as long as they have waited (the product-limit estimate),
    so the curve is not as rosy as means over Closed tickets.
    """
    tickets = each_ticket_once(m.tickets, "priority", "status", "resolution_hours", "created_date")
    last = m.tickets.agg(F.max("created_date")).scalar()
    resolved = is_closed() & F.col("resolution_hours").isNotNull()
    waited = F.when(is_unresolved(), 24 * F.datediff(last, F.col("created_date")))
    counts = tickets.select("priority", F.when(resolved, F.col("resolution_hours")).otherwise(waited).alias("hours"), resolved.alias("resolved")).where(
        "hours is not null").groupBy("priority", "hours").agg(F.count(F.lit(1)).alias("n"), count_when(F.col("resolved")).alias("resolved"))
    by_hours = Window.partitionBy("priority").orderBy("hours")
    at_risk = F.sum("n").over(by_hours.rowsBetween(0, Window.unboundedFollowing))
    steps = counts.withColumn("at_risk", at_risk).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_hours.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("priority", "hours", "at_risk", "resolved", share.alias("unresolved_share")).orderBy(*asc_nulls_first("priority"), "hours")


def measure_response_times(m: SupportTables, openings: DataFrame) -> DataFrame:
    """Minutes to the first response and SLA compliance by the clock, per priority and channel.

    Exact percentiles come from the number of tickets at each minute, not from sorting tickets.
    """
    opened = openings.where(F.col("opened_at").isNotNull()).select("ticket_id", "opened_at", "channel").dropDuplicates(["ticket_id"])
    events = m.updates.select("ticket_id", "changed_at", "status").join(opened, "ticket_id").where(F.col("changed_at") >= F.col("opened_at"))
    waits = events.groupBy("ticket_id", "opened_at", "channel").agg(
        F.min("changed_at").alias("responded_at"), F.min(F.when(F.col("status") == CLOSED, F.col("changed_at"))).alias("closed_at"))
    tickets = each_ticket_once(m.tickets, "priority", "sla_hours").join(waits, "ticket_id")

    def seconds(until: str) -> F.Column:
        return (F.unix_micros(until) - F.unix_micros("opened_at")) / F.lit(1e6)

    within = seconds("closed_at") <= 3600 * F.col("sla_hours")
    keys = ["priority", "channel"]
    counts = tickets.groupBy(*keys, F.floor(seconds("responded_at") / 60).alias("minutes")).agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("resolved"), count_when(within).alias("met"), count_when(~within).alias("breached"))
    upto = counts.withColumns({"upto": F.sum("n").over(Window.partitionBy(*keys).orderBy("minutes")), "all": F.sum("n").over(Window.partitionBy(*keys))})

    def percentile(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("minutes")))

    return upto.groupBy(*keys).agg(
        F.sum("n").alias("responded_tickets"), percentile(50).alias("median_response_minutes"), percentile(90).alias("p90_response_minutes"),
        F.sum("resolved").alias("resolved_tickets"), F.sum("met").alias("met_sla"), F.sum("breached").alias("breached_sla"),
    ).orderBy(*asc_nulls_first(*keys))
