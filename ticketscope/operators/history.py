"""The history of every ticket in the change feed, one row per state and the period it held.

A ticket's states are cut into days, which are contiguous in time.  Neighbours
within a day come from a window over that day alone, neighbours across days
from one row per ticket and day, so no task ever orders all events of a ticket
that holds a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = ["ticket_id", "_day"]


def _states(updates: DataFrame, openings: DataFrame) -> DataFrame:
    """Each ticket's opening, where known to precede its events, and its last event at every moment.

    Events keep the greatest update_id of a moment, which redelivered copies cannot change.
    """
    events = updates.groupBy("ticket_id", F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("update_id", "status", "engineer_id")).alias("_event")).select(
        "ticket_id", "valid_from", F.struct("_event.status", "_event.engineer_id").alias("_state"))
    first = updates.groupBy("ticket_id").agg(F.min("changed_at").alias("_first"))
    opened = openings.select("ticket_id", "opened_at").dropDuplicates(["ticket_id"]).join(first, "ticket_id").where(
        F.col("opened_at") < F.col("_first")).select(
        "ticket_id", F.col("opened_at").alias("valid_from"),
        F.struct(F.lit("Open").alias("status"), F.lit(None).cast("bigint").alias("engineer_id")).alias("_state"))
    return events.unionByName(opened).withColumn("_day", F.date_trunc("day", "valid_from"))


def ticket_history(updates: DataFrame, openings: DataFrame) -> DataFrame:
    """Per ticket and state: status, engineer_id, valid_from, and valid_to, null for the ticket's present state.

    Periods of a ticket follow each other without gap or overlap.  Neighbouring
    states equal in status and engineer are one.  Tickets without events have no
    history; an opening without a time, or not before the first event, is left out.
    """
    in_day = Window.partitionBy(DAY).orderBy("valid_from")
    by_day = Window.partitionBy("ticket_id").orderBy("_day")
    states = _states(updates, openings)
    days = states.groupBy(DAY).agg(F.max_by("_state", "valid_from").alias("_last")).select(
        *DAY, F.lag("_last").over(by_day).alias("_last_before"))
    before = F.coalesce(F.lag("_state").over(in_day), F.col("_last_before"))
    changes = states.join(days, DAY).withColumn("_before", before).where(
        ~F.col("_state").eqNullSafe(F.col("_before"))).select(*DAY, "valid_from", "_state")
    following = changes.groupBy(DAY).agg(F.min("valid_from").alias("_first")).select(
        *DAY, F.lead("_first").over(by_day).alias("_first_after"))
    return changes.join(following, DAY).select(
        "ticket_id", "_state.status", "_state.engineer_id", "valid_from",
        F.coalesce(F.lead("valid_from").over(in_day), F.col("_first_after")).alias("valid_to"))
