"""Dashboard pages hold exactly the figures of the reports they are drawn from, with and without slicers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketscope.plans import dashboard, root_cause, segments, trends
from ticketscope.sources.tables import read_support_tables

CUSTOMER_VISUALS = {"total_tickets": "industry_breakdown", "avg_resolution_hrs": "industry_breakdown",
                    "avg_csat": "csat_by_industry"}
TEAM_VISUALS = {"total_tickets": "team_comparison", "sla_compliance_pct": "team_comparison",
                "avg_resolution_hrs": "resolution_hours_by_team", "avg_csat": "csat_by_team"}


def _long(df, visual, category, series):
    return [(visual if isinstance(visual, str) else visual[s], None if r[category] is None else str(r[category]), s,
             None if r[s] is None else float(r[s])) for r in df.collect() for s in series]


def _same(got, want):
    return sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def m(spark, data_root, request):
    return read_support_tables(spark, str(data_root / request.param))


@pytest.mark.parametrize("plans", [None, ["Enterprise", "Starter"]])
def test_customer_page(m, plans):
    customers = m.customers if plans is None else m.customers.where(F.col("subscription_plan").isin(*plans))
    s = m.replace(customers=customers)
    want = (_long(segments.top_customers(s), "top_customers", "customer_name",
                  ["total_tickets", "open_tickets", "avg_resolution_hrs"])
            + _long(segments.volume_by_industry(s), CUSTOMER_VISUALS, "industry",
                    ["total_tickets", "avg_resolution_hrs", "avg_csat"])
            + _long(segments.service_by_plan(s), "sla_compliance_by_plan", "subscription_plan",
                    ["sla_compliance_pct", "total_tickets"]))
    assert _same(dashboard.dashboard_customers(m, plans), want)


@pytest.mark.parametrize("teams", [None, ["Security"]])
def test_engineer_page(m, teams):
    engineers = m.engineers if teams is None else m.engineers.where(F.col("team").isin(*teams))
    s = m.replace(engineers=engineers)
    want = (_long(segments.engineer_performance(s), "top_engineers", "engineer_name",
                  ["tickets_resolved", "avg_resolution_hrs", "sla_compliance_pct", "avg_csat"])
            + _long(segments.team_performance(s), TEAM_VISUALS, "team",
                    ["total_tickets", "sla_compliance_pct", "avg_resolution_hrs", "avg_csat"]))
    assert _same(dashboard.dashboard_engineers(m, teams), want)


@pytest.mark.parametrize("priorities", [None, ["Critical", "Low"]])
def test_incident_page(m, priorities):
    s = m if priorities is None else m.replace(tickets=m.tickets.where(F.col("priority").isin(*priorities)))
    trend = [("monthly_trend_by_priority", r.month, r.priority, float(r.ticket_count)) for r in trends.monthly_trend_by_priority(s).collect()]
    want = (_long(root_cause.root_cause_frequency(s), "root_cause_frequency", "root_cause", ["total_incidents", "pct_of_total"])
            + _long(root_cause.root_cause_by_priority(s), "root_cause_by_priority", "root_cause", ["critical", "high", "medium", "low", "total"])
            + trend + _long(root_cause.root_cause_breach_rate(s), "sla_breaches_by_cause", "root_cause", ["sla_breaches", "breach_rate_pct"]))
    assert _same(dashboard.dashboard_incidents(m, priorities), want)


def test_incident_page_with_priority_slicer(m):
    page = dashboard.dashboard_incidents(m, ["Critical"])
    s = m.replace(tickets=m.tickets.where(F.col("priority") == "Critical"))
    freq = {r.root_cause: float(r.total_incidents) for r in root_cause.root_cause_frequency(s).collect()}
    got = {r.category: r.value for r in page.where((F.col("visual") == "root_cause_frequency")
                                                    & (F.col("series") == "total_incidents")).collect()}
    assert got == freq
    trend = page.where(F.col("visual") == "monthly_trend_by_priority").agg(F.sum("value")).first()[0]
    assert trend == float(trends.monthly_trend_by_priority(s).agg(F.sum("ticket_count")).first()[0])
    assert page.where(F.col("visual") == "monthly_trend_by_priority").select("series").distinct().count() == 1
