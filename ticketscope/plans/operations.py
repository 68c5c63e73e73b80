"""Operational views: daily backlog, ageing of open tickets, engineer workload,
dispatching and customer incident bursts.

Daily figures are reduced to one row per calendar day before any window runs,
so the cumulative backlog is a running sum over days (bounded by the calendar),
not over tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import PRIORITIES, count_when, is_unresolved, priority_position
from ticketscope.operators import sessions
from ticketscope.operators.numbering import number_rows
from ticketscope.operators.rollup import each_ticket_once
from ticketscope.sources.storage import computed_once
from ticketscope.sources.tables import SupportTables


def daily_open_backlog(m: SupportTables) -> DataFrame:
    """Tickets opened, resolved and still unresolved on every calendar day of the creation range."""
    t = m.tickets.where(F.col("created_date").isNotNull())
    created, resolved = F.col("created_date"), F.col("resolved_date")
    # Each ticket contributes up to three dated events: opened, resolved, and leaving the backlog
    # (the later of creation and resolution, so a resolution dated before creation still counts once).
    events = t.select(F.explode(F.array(
        F.struct(created.alias("day"), F.lit("opened").alias("kind")),
        F.struct(resolved.alias("day"), F.lit("resolved").alias("kind")),
        F.struct(F.when(resolved.isNotNull(), F.greatest(created, resolved)).alias("day"), F.lit("left").alias("kind")),
    )).alias("e")).where(F.col("e.day").isNotNull())
    per_day = events.groupBy(F.col("e.day").alias("day")).agg(
        count_when(F.col("e.kind") == "opened").alias("opened"),
        count_when(F.col("e.kind") == "resolved").alias("resolved"),
        count_when(F.col("e.kind") == "left").alias("left_backlog"),
    )
    span = t.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = calendar.join(per_day, "day", "left").na.fill(0, ["opened", "resolved", "left_backlog"])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "day",
        F.col("opened").cast("bigint").alias("opened"),
        F.col("resolved").cast("bigint").alias("resolved"),
        (F.sum("opened").over(upto) - F.sum("left_backlog").over(upto)).cast("bigint").alias("open_backlog"),
    ).orderBy("day")


AGE_BANDS = [(1, "0-1"), (7, "2-7"), (30, "8-30"), (90, "31-90")]
OLDEST_BAND = "91+"


def open_ticket_aging(m: SupportTables, as_of: dt.date | str) -> DataFrame:
    """Unresolved tickets by priority and age band at ``as_of``, with the oldest creation date."""
    ref = F.lit(as_of).cast("date")
    t = m.tickets.where(is_unresolved() & (F.col("created_date") <= ref))
    band = _age_band(F.datediff(ref, F.col("created_date")))
    return t.groupBy("priority", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min("created_date").alias("oldest_created"),
    ).orderBy(F.col("priority").asc_nulls_first(), "age_band")


def _age_band(age: F.Column) -> F.Column:
    band = F.lit(OLDEST_BAND)
    for upper, label in reversed(AGE_BANDS):
        band = F.when(age <= upper, label).otherwise(band)
    return band


def backlog_by_team(m: SupportTables, as_of: dt.date | str) -> DataFrame:
    """Unresolved tickets per support team and age band at ``as_of``, for staffing.

    Tickets whose engineer is unassigned or not on the roster fall in the NULL
    team.  Counts are taken per engineer first, so the roster join sees one row
    per engineer and band.
    """
    ref = F.lit(as_of).cast("date")
    t = m.tickets.where(is_unresolved() & (F.col("created_date") <= ref))
    band = _age_band(F.datediff(ref, F.col("created_date"))).alias("age_band")
    per_engineer = t.groupBy("engineer_id", band).agg(
        F.count(F.lit(1)).alias("_n"),
        count_when(F.col("priority") == "Critical").alias("_critical"),
        F.min("created_date").alias("_oldest"),
    )
    roster = m.engineers.select("engineer_id", "team")
    joined = per_engineer.join(roster, "engineer_id", "left")
    return joined.groupBy("team", "age_band").agg(
        F.sum("_n").alias("open_tickets"),
        F.sum("_critical").alias("critical_open"),
        F.min("_oldest").alias("oldest_created"),
    ).orderBy(F.col("team").asc_nulls_first(), "age_band")


def engineer_open_workload(m: SupportTables) -> DataFrame:
    """Distinct unresolved tickets held by each engineer of the roster (zeros for idle engineers)."""
    held = m.tickets.where(is_unresolved() & F.col("engineer_id").isNotNull()).select(
        "ticket_id", "engineer_id", "status", "priority", "created_date").distinct()
    g = held.groupBy("engineer_id").agg(
        count_when(F.col("status") == "Open").alias("open_tickets"),
        count_when(F.col("status") == "In Progress").alias("in_progress_tickets"),
        count_when(F.col("priority") == "Critical").alias("critical_open"),
        F.min("created_date").alias("oldest_created"),
    )
    roster = m.engineers.select("engineer_id", "engineer_name", "team")
    out = roster.join(g, "engineer_id", "left").na.fill(0, ["open_tickets", "in_progress_tickets", "critical_open"])
    return out.select("engineer_id", "engineer_name", "team", "open_tickets", "in_progress_tickets",
                      "critical_open", "oldest_created").orderBy("engineer_id")


def customer_incident_bursts(m: SupportTables, gap_days: int = 7, min_tickets: int = 5) -> DataFrame:
    """Bursts of tickets from one customer; see ``operators.sessions``."""
    return sessions.customer_incident_bursts(m.tickets, gap_days, min_tickets)


def dispatch_waiting_tickets(m: SupportTables) -> DataFrame:
    """Hand every unresolved ticket without an engineer to the one with the fewest, most urgent tickets first.

    Handing them out one after another fills places in a fixed order: an engineer with three
    tickets has a fourth place, a fifth and so on, and lower places go first.  So tickets and
    places are numbered in their orders and matched by number, without any loop.
    """
    columns = ["priority", "created_date", "engineer_id"]
    unresolved = computed_once(each_ticket_once(m.tickets.where(is_unresolved()), *columns))
    waiting = unresolved.where(F.col("engineer_id").isNull())
    urgency = F.when(priority_position() == 0, len(PRIORITIES) + 1).otherwise(priority_position())
    waiting = number_rows(waiting.select("ticket_id", "priority", "created_date", urgency.alias("_urgency")),
                          [F.col("_urgency").asc(), F.col("created_date").asc_nulls_last(), F.col("ticket_id").asc()], out="_place", start=1)
    held = unresolved.groupBy("engineer_id").agg(F.count(F.lit(1)).alias("load"))
    loads = m.engineers.select("engineer_id").distinct().join(held, "engineer_id", "left").na.fill(0, ["load"])
    # All places up to this load are enough: the least that any group of the least loaded engineers needs.
    upto = Window.orderBy("load")
    groups = loads.groupBy("load").agg(F.count(F.lit(1)).alias("n")).select(
        F.sum("n").over(upto).alias("n"), F.sum(F.col("n") * F.col("load")).over(upto).alias("tickets"))
    level = groups.agg(F.min(F.ceil((F.col("tickets") + F.lit(waiting.count())) / F.col("n")))).first()[0] or 0
    places = loads.where(F.col("load") < level).select("engineer_id", F.explode(F.sequence(F.col("load") + 1, F.lit(level))).alias("engineer_load"))
    places = number_rows(places, [F.col("engineer_load").asc(), F.col("engineer_id").asc()], out="_place", start=1)
    return waiting.join(places, "_place", "left").select("ticket_id", "priority", "engineer_id", "engineer_load").orderBy("ticket_id")
