"""Rankings, monthly trends, breach hotspots and per-engineer scorecards.

Windows run only over already aggregated rows: months (bounded by the
calendar, not by the data) or the distinct values used for ranking (see
``operators.ranking``), never over raw tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    breached_sla,
    count_when,
    exact_ratio,
    is_closed,
    met_sla,
    month_of,
    percentage,
    priority_position,
)
from ticketscope.operators.ranking import asc_nulls_first, rank_desc
from ticketscope.operators.rollup import category_sums, partial_sums, rated_tickets, resum, with_feedback_fanout
from ticketscope.sources.storage import computed_once
from ticketscope.sources.tables import SupportTables

ENGINEER_GROUP = ["engineer_name", "team"]


def _resolved_by_engineer(m: SupportTables) -> DataFrame:
    names = ["rows", "hours_sum", "hours_n"]
    parts = partial_sums(m.tickets.where(is_closed()), ["engineer_id"], names)
    dims = m.engineers.select("engineer_id", *ENGINEER_GROUP)
    g = resum(parts.join(dims, "engineer_id", "inner"), ENGINEER_GROUP, names)
    # Ranks are joined back to this result, so it is kept instead of scanning the tickets again.
    return computed_once(g.select(
        *ENGINEER_GROUP,
        F.col("rows").alias("tickets_resolved"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
    ))


def engineer_ranking(m: SupportTables) -> DataFrame:
    """Engineers ranked by Closed tickets resolved, overall and within their team (ties share)."""
    g = m.shared(_resolved_by_engineer)
    g = rank_desc(g, "tickets_resolved", "overall_rank")
    g = rank_desc(g, "tickets_resolved", "rank_within_team", partition=["team"])
    return g.select(*ENGINEER_GROUP, "tickets_resolved", "avg_resolution_hrs", "overall_rank",
                    "rank_within_team").orderBy("overall_rank", *asc_nulls_first(*ENGINEER_GROUP))


def top_engineers_per_team(m: SupportTables, top: int = 3) -> DataFrame:
    """Engineers holding each team's ``top`` highest distinct resolved counts; ties kept."""
    g = rank_desc(m.shared(_resolved_by_engineer), "tickets_resolved", "team_rank", partition=["team"], dense=True)
    return g.where(F.col("team_rank") <= top).orderBy(
        F.col("team").asc_nulls_first(), "team_rank", *asc_nulls_first("engineer_name"))


def _month_window() -> Window:
    return Window.orderBy(F.col("month").asc_nulls_first())


def monthly_trend(m: SupportTables) -> DataFrame:
    """Tickets, critical and Closed tickets per creation month, with growth over the previous month present."""
    g = category_sums(m, ["month"], ["rows", "critical_rows", "closed_rows"]).select(
        "month",
        F.col("rows").alias("total_tickets"),
        F.col("critical_rows").alias("critical_tickets"),
        F.col("closed_rows").alias("resolved_tickets"),
    )
    prev = F.lag("total_tickets").over(_month_window())
    g = g.withColumn("prev_month_tickets", prev)
    growth = percentage(F.col("total_tickets") - F.col("prev_month_tickets"), F.col("prev_month_tickets"))
    return g.withColumn("mom_growth_pct", growth).orderBy(F.col("month").asc_nulls_first())


def monthly_running_total(m: SupportTables) -> DataFrame:
    """Tickets per creation month and their cumulative total in month order."""
    g = category_sums(m, ["month"], ["rows"]).withColumnRenamed("rows", "tickets_this_month")
    upto = _month_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("running_total", F.sum("tickets_this_month").over(upto)).orderBy(
        F.col("month").asc_nulls_first())


def monthly_trend_by_priority(m: SupportTables) -> DataFrame:
    """Tickets per creation month and priority as stored; absent pairs are not filled."""
    return month_priority_rows(m).orderBy(F.col("month").asc_nulls_first(), priority_position(),
                                          *asc_nulls_first("priority"))


def month_priority_rows(m: SupportTables) -> DataFrame:
    """``monthly_trend_by_priority`` without its ordering."""
    return category_sums(m, ["month", "priority"], ["rows"]).withColumnRenamed("rows", "ticket_count")


def sla_breach_hotspots(m: SupportTables, limit: int | None = 15) -> DataFrame:
    """Root cause and priority pairs with the most breaches among Closed tickets of known customers and products."""
    over = F.col("resolution_hours") - F.col("sla_hours")
    breaches = m.tickets.where(is_closed() & breached_sla()).withColumn("over", over)
    parts = breaches.groupBy("customer_id", "product_id", "root_cause", "priority").agg(
        F.count(F.lit(1)).alias("n"), F.sum("over").alias("over_sum"), F.max("over").alias("over_max"))
    parts = parts.join(m.customers.select("customer_id"), "customer_id", "left_semi")
    parts = parts.join(m.products.select("product_id"), "product_id", "left_semi")
    g = parts.groupBy("root_cause", "priority").agg(
        F.sum("n").alias("breach_count"), F.sum("over_sum").alias("over_sum"),
        F.max("over_max").alias("worst_breach_hrs"))
    out = g.select("root_cause", "priority", "breach_count",
                   exact_ratio("over_sum", "breach_count", 1).alias("avg_hours_over_sla"),
                   "worst_breach_hrs")
    ordered = out.orderBy(F.col("breach_count").desc(), *asc_nulls_first("root_cause", "priority"))
    return ordered if limit is None else ordered.limit(limit)


def monthly_sla_compliance(m: SupportTables) -> DataFrame:
    """Compliance of Closed tickets per creation month and priority, for the trend line."""
    closed = m.tickets.where(is_closed())
    return (
        closed.groupBy(month_of().alias("month"), "priority")
        .agg(
            F.count(F.lit(1)).alias("closed_tickets"),
            count_when(met_sla()).alias("met_sla"),
            count_when(breached_sla()).alias("breached_sla"),
        )
        .withColumn("compliance_pct", percentage("met_sla", "closed_tickets"))
        .orderBy(F.col("month").asc_nulls_first(), priority_position(), *asc_nulls_first("priority"))
    )


def monthly_csat(m: SupportTables) -> DataFrame:
    """Mean rating and dissatisfaction per creation month of the rated ticket."""
    rated = rated_tickets(m.tickets.select("ticket_id", "created_date"), m.feedback)
    g = partial_sums(rated, [month_of().alias("month")], ["fb_rows", "rating_sum", "rating_n", "low_ratings"])
    return g.select(
        "month",
        F.col("fb_rows").alias("feedback_count"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
        F.col("low_ratings").alias("dissatisfied_count"),
        percentage("low_ratings", "fb_rows").alias("dissatisfaction_rate_pct"),
    ).orderBy(F.col("month").asc_nulls_first())


def engineer_monthly_scorecard(m: SupportTables) -> DataFrame:
    """Closed tickets, hours, compliance and rating per engineer id and creation month."""
    names = ["rows", "hours_sum", "hours_n", "met_rows", "rating_sum", "rating_n"]
    closed = m.tickets.where(is_closed() & F.col("engineer_id").isNotNull())
    fan = with_feedback_fanout(closed, m.feedback)
    g = partial_sums(fan, ["engineer_id", month_of().alias("month")], names, weight="w")
    return g.select(
        "engineer_id", "month",
        F.col("rows").alias("tickets_resolved"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        percentage("met_rows", "rows").alias("sla_compliance_pct"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
    ).orderBy("engineer_id", F.col("month").asc_nulls_first())


def feedback_response_rate(m: SupportTables) -> DataFrame:
    """Share of distinct Closed tickets with at least one feedback row, per creation month."""
    closed = m.tickets.where(is_closed()).select("ticket_id", month_of().alias("month")).distinct()
    rated_ids = m.feedback.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
    flagged = closed.join(rated_ids.withColumn("rated", F.lit(True)), "ticket_id", "left")
    g = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("closed_tickets"),
        count_when(F.col("rated")).alias("rated_tickets"),
    )
    return g.withColumn("response_rate_pct", percentage("rated_tickets", "closed_tickets")).orderBy(
        F.col("month").asc_nulls_first())


def monthly_resolution_hours(m: SupportTables) -> DataFrame:
    """Closed tickets and their mean, fastest and slowest resolution hours per creation month and priority.

    The resolution-time trend line: how long each priority took to close, month by month.
    """
    closed = m.tickets.where(is_closed())
    return closed.groupBy(month_of().alias("month"), "priority").agg(
        F.count(F.lit(1)).alias("closed_tickets"),
        exact_ratio(F.sum("resolution_hours"), F.count("resolution_hours"), 1).alias("avg_resolution_hrs"),
        F.min("resolution_hours").alias("fastest_hours"),
        F.max("resolution_hours").alias("slowest_hours"),
    ).orderBy(F.col("month").asc_nulls_first(), priority_position(), *asc_nulls_first("priority"))
