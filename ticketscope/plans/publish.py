"""Publish every report and dashboard dataset as a named table.

The five input tables are first copied as Parquet under the shared checkpoint
folder, so every published table of one run is computed from the same snapshot even
if the sources change meanwhile, and each report reads only the columns it needs.
Tickets and feedback are bucketed on ticket_id there: they are shuffled once, not
again by each report that joins them.  Sums that several reports start from are computed
once and stored there too, so these reports do not scan the tickets one by one.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import PRIORITIES
from ticketscope.plans import dashboard, kpi, root_cause, segments, trends
from ticketscope.sources import catalog, storage
from ticketscope.sources.tables import SupportTables

Report = Callable[[SupportTables], DataFrame]

# The core reports and the six dashboard datasets with their default parameters, by published
# table name; the two parameterised reports are added per priority and per team.
REPORTS: dict[str, Report] = {
    "total_tickets": kpi.total_tickets,
    "tickets_by_status": kpi.tickets_by_status,
    "sla_compliance": kpi.sla_compliance,
    "sla_compliance_by_priority": kpi.sla_compliance_by_priority,
    "resolution_time_by_priority": kpi.resolution_time_by_priority,
    "csat_summary": kpi.csat_summary,
    "tickets_by_priority": kpi.tickets_by_priority,
    "overdue_open_tickets": kpi.overdue_open_tickets,
    "top_customers": segments.top_customers,
    "problem_products": segments.problem_products,
    "volume_by_industry": segments.volume_by_industry,
    "service_by_plan": segments.service_by_plan,
    "engineer_performance": segments.engineer_performance,
    "team_performance": segments.team_performance,
    "at_risk_customers": segments.at_risk_customers,
    "volume_by_country": segments.volume_by_country,
    "engineer_ranking": trends.engineer_ranking,
    "monthly_trend": trends.monthly_trend,
    "monthly_running_total": trends.monthly_running_total,
    "top_engineers_per_team": trends.top_engineers_per_team,
    "sla_breach_hotspots": trends.sla_breach_hotspots,
    "customer_health": segments.customer_health,
    "root_cause_frequency": root_cause.root_cause_frequency,
    "root_cause_by_priority": root_cause.root_cause_by_priority,
    "root_cause_breach_rate": root_cause.root_cause_breach_rate,
    "root_cause_trend": root_cause.root_cause_trend,
    "product_root_cause_matrix": root_cause.product_root_cause_matrix,
    "recurring_incidents": root_cause.recurring_incidents,
    "root_cause_csat": root_cause.root_cause_csat,
    "executive_incident_summary": root_cause.executive_incident_summary,
    "dashboard_executive_cards": dashboard.dashboard_executive_cards,
    "dashboard_executive_charts": dashboard.dashboard_executive_charts,
    "monthly_trend_by_priority": trends.monthly_trend_by_priority,
    "dashboard_customers": dashboard.dashboard_customers,
    "dashboard_engineers": dashboard.dashboard_engineers,
    "dashboard_incidents": dashboard.dashboard_incidents,
}


def table_names(prefix: str, values: list[str]) -> dict[str, str]:
    """A table name for each value; values that differ only in case or punctuation are numbered."""
    names, seen = {}, Counter()
    for value in sorted(values):
        name = prefix + "".join(ch.lower() if ch.isalnum() else "_" for ch in value).strip("_")
        seen[name] += 1
        names[value] = name if seen[name] == 1 else f"{name}__{seen[name]}"
    return names


TICKETS_PER_BUCKET = 250_000


@contextmanager
def snapshot(m: SupportTables, database: str) -> Iterator[SupportTables]:
    """The five report inputs, copied so that later reads see one consistent state.

    The bucketed copies have names in ``database`` until the reports are written.
    """
    spark = m.tickets.sparkSession
    folder = storage.job_folder(spark, "report_snapshot")
    copies = {}
    for name in ("customers", "products", "engineers"):
        getattr(m, name).write.parquet(f"{folder}/{name}")
        copies[name] = spark.read.parquet(f"{folder}/{name}")
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + m.tickets.count() // TICKETS_PER_BUCKET)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    named = {name: f"`{database}`.`snapshot_{uuid.uuid4().hex[:12]}_{name}`" for name in ("tickets", "feedback")}
    try:
        for name, table in named.items():
            getattr(m, name).repartition(buckets, "ticket_id").write.bucketBy(buckets, "ticket_id").option(
                "path", f"{folder}/{name}").saveAsTable(table)
            copies[name] = spark.table(table)
        yield m.replace(**copies)
    finally:
        for table in named.values():
            # Forgets the name only: files at an explicit location stay.
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def publish_report_tables(m: SupportTables, database: str) -> DataFrame:
    """Write every report to ``database.<name>`` (replacing earlier versions); return rows per table."""
    with snapshot(m, database) as snap:
        return _publish(snap.for_many_reports(), database)


def _publish(snap: SupportTables, database: str) -> DataFrame:
    jobs: dict[str, DataFrame] = {name: report(snap) for name, report in REPORTS.items()}
    for p, name in table_names("sla_report_", list(PRIORITIES)).items():
        jobs[name] = kpi.sla_report(snap, p)
    # Teams are a short list of labels, so they are fetched to choose the per-team reports.
    teams = [r["team"] for r in snap.engineers.where(F.col("team").isNotNull()).select("team").distinct().collect()]
    for team, name in table_names("engineer_report_", teams).items():
        jobs[name] = segments.engineer_report(snap, team)
    counts = []
    for name, df in jobs.items():
        stored = catalog.save_table(df, database, name)
        counts.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
