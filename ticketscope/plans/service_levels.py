"""The nightly refresh: from raw tickets and their change feed to service levels per team.

Clean and bad tickets are kept in one stored table, and the two tables that users read are
views of it.  A refresh replaces that table in one step, so nobody ever sees new clean
tickets beside old bad ones, wherever a run stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    PRIORITIES,
    STATUSES,
    count_when,
    is_closed,
    met_sla,
    percentage,
    priority_position,
)
from ticketscope.operators.changefeed import merge_updates_into_tickets
from ticketscope.operators.quality import canonical
from ticketscope.operators.ranking import asc_nulls_first
from ticketscope.sources import catalog
from ticketscope.sources.tables import SupportTables

STORED, CLEAN, BAD = "refreshed_tickets", "service_tickets", "service_tickets_quarantine"


def current_tickets(m: SupportTables) -> DataFrame:
    """One row per ticket in its latest known state, spellings standardised; ``reason`` tells why a bad one is bad."""
    latest = merge_updates_into_tickets(m.tickets, m.updates).withColumns(
        {"priority": canonical(F.col("priority"), PRIORITIES), "status": canonical(F.col("status"), STATUSES)})
    reason = (
        F.when(F.col("priority").isNull() | ~F.col("priority").isin(*PRIORITIES), "bad_priority")
        .when(F.col("status").isNull() | ~F.col("status").isin(*STATUSES), "bad_status")
        .when(is_closed() & F.col("resolution_hours").isNull(), "missing_hours")
    )
    return latest.withColumn("reason", reason)


def publish_tickets(tickets: DataFrame, database: str) -> DataFrame:
    """Store ``current_tickets`` as a table of clean tickets and one of bad ones, both replaced at once; return the clean ones."""
    spark = tickets.sparkSession
    catalog.save_table(tickets, database, STORED)
    columns = ", ".join(f"`{c}`" for c in tickets.columns if c != "reason")
    for view, shown in ((CLEAN, f"SELECT {columns} FROM `{database}`.`{STORED}` WHERE reason IS NULL"),
                        (BAD, f"SELECT {columns}, reason FROM `{database}`.`{STORED}` WHERE reason IS NOT NULL")):
        if not spark.catalog.tableExists(f"{database}.{view}"):
            spark.sql(f"CREATE VIEW `{database}`.`{view}` AS {shown}")
    return spark.table(f"`{database}`.`{CLEAN}`")


def service_levels(tickets: DataFrame, engineers: DataFrame) -> DataFrame:
    """Tickets and SLA compliance per team and priority."""
    sums = {"tickets": F.count(F.lit(1)), "closed_tickets": count_when(is_closed()), "met_sla": count_when(is_closed() & met_sla())}
    parts = tickets.groupBy("engineer_id", "priority").agg(*[c.alias(n) for n, c in sums.items()])
    teams = parts.join(engineers.select("engineer_id", "team"), "engineer_id", "left").groupBy("team", "priority").agg(
        *[F.sum(n).alias(n) for n in sums])
    return teams.withColumn("compliance_pct", percentage("met_sla", "closed_tickets")).orderBy(
        *asc_nulls_first("team"), priority_position())


def refresh_service_levels(m: SupportTables, database: str) -> DataFrame:
    """Refresh the stored tickets and report service levels from them."""
    return service_levels(publish_tickets(current_tickets(m), database), m.engineers)
