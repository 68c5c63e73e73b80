"""The ticket change feed: latest state, reassignments and merging into tickets.

Redelivered events repeat their update_id with identical columns.  The latest
event of a ticket is the greatest (changed_at, update_id) pair, found with
``max`` over a struct: an aggregate that Spark combines map-side and that
redelivered copies cannot change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import CLOSED, add_whole_days_of_hours, percentage


def _latest_event():
    """The event with the greatest (changed_at, update_id), as a struct."""
    return F.max(F.struct("changed_at", "update_id", "status", "engineer_id", "resolution_hours"))


def current_ticket_state(updates: DataFrame) -> DataFrame:
    """Per ticket: status, engineer and hours of its latest event, when it happened, and distinct events."""
    g = updates.groupBy("ticket_id").agg(
        _latest_event().alias("_last"),
        F.count_distinct("update_id").alias("event_count"),
    )
    return g.select(
        "ticket_id",
        F.col("_last.status").alias("status"),
        F.col("_last.engineer_id").alias("engineer_id"),
        F.col("_last.resolution_hours").alias("resolution_hours"),
        F.col("_last.changed_at").alias("last_changed_at"),
        "event_count",
    )


def ticket_reassignments(updates: DataFrame) -> DataFrame:
    """Tickets whose engineer changed between consecutive events (events without an engineer skipped).

    A ticket's events are cut into day chunks, which are contiguous in event
    order.  Changes inside a chunk are found with a window over that chunk alone,
    and changes across chunk borders by comparing each chunk's first engineer with
    the previous chunk's last one.  No task ever orders all of one ticket's events,
    however many a single ticket has.
    """
    events = updates.where(F.col("engineer_id").isNotNull()).dropDuplicates(["update_id"]).withColumn(
        "_chunk", F.date_trunc("day", "changed_at"))
    in_chunk = Window.partitionBy("ticket_id", "_chunk").orderBy("changed_at", "update_id")
    prev = F.lag("engineer_id").over(in_chunk)
    flagged = events.withColumn("_moved", F.when(prev.isNotNull() & (prev != F.col("engineer_id")), 1).otherwise(0))
    chunks = flagged.groupBy("ticket_id", "_chunk").agg(
        F.sum("_moved").alias("_inside"),
        F.min(F.struct("changed_at", "update_id", "engineer_id")).alias("_first"),
        F.max(F.struct("changed_at", "update_id", "engineer_id")).alias("_last"),
    )
    prev_last = F.lag(F.col("_last.engineer_id")).over(Window.partitionBy("ticket_id").orderBy("_chunk"))
    chunks = chunks.withColumn("_border", F.when(prev_last != F.col("_first.engineer_id"), 1).otherwise(0))
    g = chunks.groupBy("ticket_id").agg(
        (F.sum("_inside") + F.sum("_border")).cast("bigint").alias("reassignments"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    ).where(F.col("reassignments") > 0)
    engineers = events.groupBy("ticket_id").agg(F.count_distinct("engineer_id").alias("distinct_engineers"))
    return g.join(engineers, "ticket_id").select(
        "ticket_id", "reassignments", "distinct_engineers",
        F.col("_first.engineer_id").alias("first_engineer_id"),
        F.col("_last.engineer_id").alias("last_engineer_id"),
    )


def engineer_handoffs(updates: DataFrame) -> DataFrame:
    """Every consecutive pair of a ticket's events with an engineer: (ticket_id, from_engineer, to_engineer).

    Built like ``ticket_reassignments``: pairs inside a (ticket, day) chunk come
    from a window over the chunk, pairs across chunk borders from the chunks'
    first and last events.
    """
    events = updates.where(F.col("engineer_id").isNotNull()).dropDuplicates(["update_id"]).withColumn(
        "_chunk", F.date_trunc("day", "changed_at"))
    in_chunk = Window.partitionBy("ticket_id", "_chunk").orderBy("changed_at", "update_id")
    inside = events.select("ticket_id", F.lag("engineer_id").over(in_chunk).alias("from_engineer"),
                           F.col("engineer_id").alias("to_engineer"))
    chunks = events.groupBy("ticket_id", "_chunk").agg(
        F.min(F.struct("changed_at", "update_id", "engineer_id")).alias("_first"),
        F.max(F.struct("changed_at", "update_id", "engineer_id")).alias("_last"),
    )
    by_chunk = Window.partitionBy("ticket_id").orderBy("_chunk")
    border = chunks.select("ticket_id", F.lag(F.col("_last.engineer_id")).over(by_chunk).alias("from_engineer"),
                           F.col("_first.engineer_id").alias("to_engineer"))
    return inside.unionByName(border).where(F.col("from_engineer").isNotNull())


def engineer_reassignment_rate(updates: DataFrame) -> DataFrame:
    """Per engineer in the change feed: tickets handled, tickets handed on to another engineer, and the rate.

    A ticket counts as handed off by an engineer when one of the engineer's
    events is followed, among the ticket's events with an engineer, by an event
    of a different engineer.
    """
    handled = updates.where(F.col("engineer_id").isNotNull()).groupBy("engineer_id").agg(
        F.count_distinct("ticket_id").alias("tickets_handled"))
    moves = engineer_handoffs(updates).where(F.col("from_engineer") != F.col("to_engineer"))
    handed = moves.select("ticket_id", F.col("from_engineer").alias("engineer_id")).distinct().groupBy(
        "engineer_id").agg(F.count(F.lit(1)).alias("tickets_handed_off"))
    out = handled.join(handed, "engineer_id", "left").na.fill(0, ["tickets_handed_off"])
    return out.select(
        "engineer_id", "tickets_handled", "tickets_handed_off",
        percentage("tickets_handed_off", "tickets_handled").alias("handoff_rate_pct"),
    ).orderBy("engineer_id")


def latest_update_per_ticket(updates: DataFrame) -> DataFrame:
    """The latest event of each ticket: status, engineer and hours."""
    g = updates.groupBy("ticket_id").agg(_latest_event().alias("_u"))
    return g.select(
        "ticket_id",
        F.col("_u.status").alias("_u_status"),
        F.col("_u.engineer_id").alias("_u_engineer_id"),
        F.col("_u.resolution_hours").alias("_u_hours"),
    )


def merge_updates_into_tickets(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Tickets with their latest known status, engineer and resolution applied.

    Deterministic in its inputs, so re-running after a stop yields the same table.
    Updates for unknown tickets are ignored here (see ``unknown_ticket_updates``).
    Repeated ticket rows are copies, so one row per ticket_id is kept.  That partitions the
    tickets by ticket_id, as the join with the latest updates needs them;
    redelivered events need no removal, as the latest-event maximum ignores copies.
    """
    t = tickets.repartition("ticket_id").dropDuplicates(["ticket_id"])
    joined = t.join(latest_update_per_ticket(updates), "ticket_id", "left")
    has_update = F.col("_u_status").isNotNull()
    status = F.when(has_update, F.col("_u_status")).otherwise(F.col("status"))
    engineer = F.when(has_update, F.coalesce(F.col("_u_engineer_id"), F.col("engineer_id"))).otherwise(
        F.col("engineer_id"))
    hours = F.when(has_update, F.when(F.col("_u_status") == CLOSED, F.col("_u_hours"))).otherwise(
        F.col("resolution_hours"))
    merged = joined.withColumn("_status", status).withColumn("_engineer", engineer).withColumn("_hours", hours)
    resolved = F.when(
        has_update,
        F.when((F.col("_status") == CLOSED) & F.col("_hours").isNotNull() & F.col("created_date").isNotNull(),
               add_whole_days_of_hours("created_date", "_hours")),
    ).otherwise(F.col("resolved_date"))
    merged = merged.withColumn("_resolved", resolved)
    return merged.select(
        "ticket_id", "customer_id", "product_id",
        F.col("_engineer").alias("engineer_id"),
        "priority",
        F.col("_status").alias("status"),
        "created_date",
        F.col("_resolved").alias("resolved_date"),
        "sla_hours",
        F.col("_hours").alias("resolution_hours"),
        "root_cause",
    )


def unknown_ticket_updates(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct change events whose ticket is not in the tickets table."""
    # Few events are left once those of known tickets are out, so repeats are dropped last.
    return updates.join(tickets.select("ticket_id"), "ticket_id", "left_anti").distinct()
