"""Headline KPIs over the ticket and feedback tables.

Each function takes the table bundle and returns a lazy DataFrame.  Grouped
KPIs have a handful of groups (statuses, priorities), so Spark's two-phase hash
aggregate reduces each task to a few rows before the shuffle; the share-of-total
window then runs over those few aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    count_when,
    equals_ignoring_case_and_accents,
    exact_mean,
    exact_ratio,
    is_unresolved,
    percentage,
    priority_position,
)
from ticketscope.operators.ranking import asc_nulls_first
from ticketscope.operators.rollup import category_sums, resum
from ticketscope.sources.tables import SupportTables


def total_tickets(m: SupportTables) -> DataFrame:
    """Number of ticket rows, repeats and NULLs included."""
    return category_sums(m, [], ["rows"]).select(F.coalesce("rows", F.lit(0)).alias("total_tickets"))


def _share_of_all(m: SupportTables, group: str, count_name: str) -> DataFrame:
    counted = category_sums(m, [group], ["rows"]).withColumnRenamed("rows", count_name)
    everything = F.sum(count_name).over(Window.partitionBy())
    return counted.withColumn("percentage", percentage(F.col(count_name), everything))


def tickets_by_status(m: SupportTables) -> DataFrame:
    """Count and share of all tickets per status as stored; largest first."""
    return _share_of_all(m, "status", "ticket_count").orderBy(
        F.col("ticket_count").desc(), *asc_nulls_first("status"))


def tickets_by_priority(m: SupportTables) -> DataFrame:
    """Count and share of all tickets per priority; unknown spellings first, then business order."""
    return _share_of_all(m, "priority", "ticket_count").orderBy(
        priority_position(), *asc_nulls_first("priority"))


def sla_compliance(m: SupportTables) -> DataFrame:
    """Share of Closed tickets resolved within their SLA; NULL with no Closed ticket."""
    closed = category_sums(m, [], ["met_rows", "rows"], closed=True)
    return closed.select(percentage("met_rows", "rows").alias("sla_compliance_pct"))


def sla_compliance_by_priority(m: SupportTables) -> DataFrame:
    """Closed tickets meeting and breaching SLA per priority, in business order."""
    closed = category_sums(m, ["priority"], ["rows", "met_rows", "breach_rows"], closed=True)
    return (
        closed.select(
            "priority",
            F.col("rows").alias("total_tickets"),
            F.col("met_rows").alias("met_sla"),
            F.col("breach_rows").alias("breached_sla"),
        )
        .withColumn("compliance_pct", percentage("met_sla", "total_tickets"))
        .orderBy(priority_position(), *asc_nulls_first("priority"))
    )


def resolution_time_by_priority(m: SupportTables) -> DataFrame:
    """Mean (2 places), fastest and slowest hours of Closed tickets per priority."""
    closed = category_sums(m, ["priority"], ["hours_sum", "hours_n", "fastest_hours", "slowest_hours"], closed=True)
    return closed.select(
        "priority", exact_ratio("hours_sum", "hours_n", 2).alias("avg_resolution_hours"), "fastest_hours", "slowest_hours",
    ).orderBy(priority_position(), *asc_nulls_first("priority"))


def csat_summary(m: SupportTables) -> DataFrame:
    """Mean rating and counts of satisfied (>= 4) and dissatisfied (<= 2) feedback rows."""
    rating = F.col("rating")
    return m.feedback.agg(
        exact_mean(rating, 2).alias("avg_csat_score"),
        F.count(F.lit(1)).alias("total_feedback"),
        count_when(rating >= 4).alias("satisfied_customers"),
        count_when(rating <= 2).alias("dissatisfied_customers"),
    )


def overdue_open_tickets(m: SupportTables, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Unresolved tickets created at least ``days`` days before ``as_of`` (default: today)."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    overdue = m.tickets.where(is_unresolved() & (F.col("created_date") <= F.date_sub(today, days)))
    return overdue.agg(F.count(F.lit(1)).alias("overdue_open_tickets"))


def sla_report(m: SupportTables, priority: str) -> DataFrame:
    """SLA figures for Closed tickets of one priority, matched ignoring case and accents.

    Always one row that echoes the argument; with no matching ticket the counts
    of met and breached tickets are NULL, as a SQL ``SUM`` over nothing is.
    """
    names = ["rows", "met_rows", "breach_rows", "hours_sum", "hours_n"]
    chosen = category_sums(m, ["priority"], names, closed=True).where(equals_ignoring_case_and_accents("priority", priority))
    return resum(chosen, [], names).select(
        F.lit(priority).alias("priority_filter"),
        F.coalesce("rows", F.lit(0)).alias("total_tickets"),
        F.col("met_rows").alias("met_sla"),
        F.col("breach_rows").alias("breached_sla"),
        percentage("met_rows", "rows").alias("compliance_pct"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
    )
