"""A tiny hand-worked data set that pins the subtle rules: shared customer names, NULL hours and
ratings, a ticket rated twice, a ticket without customer, a month with no tickets, ties in ranks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketscope.functions import measures
from ticketscope.plans import incidents, kpi, root_cause, segments, trends
from ticketscope.sources import tables
from ticketscope.sources.tables import SupportTables

D = dt.date


@pytest.fixture(scope="module")
def m(spark):
    customers = [(1, "Acme", "Banking", "USA", "Basic"), (2, "Acme", "Banking", "UK", "Basic"),
                 (3, "Acme", "Retail", "USA", "Premium"), (4, "Birch, Oak and Co", "Telecom", "India", "Enterprise"),
                 (5, "Idle Ltd", "Retail", "UK", "Basic")]
    products = [(1, "Alpha", "v1.0"), (2, "Beta", "v2.1")]
    engineers = [(1, "Eng A", "Cloud Ops"), (2, "Eng B", "Cloud Ops"), (3, "Eng C", "Cloud Ops"), (4, "Eng D", "Security")]
    tickets = [
        (1, 1, 1, 1, "Critical", "Closed", D(2024, 1, 5), D(2024, 1, 5), 4, 4, "API Failure"),
        (2, 1, 1, 1, "Critical", "Closed", D(2024, 1, 20), D(2024, 1, 20), 4, 5, "API Failure"),
        (3, 2, 1, 2, "High", "Closed", D(2024, 1, 31), D(2024, 2, 1), 8, 24, "API Failure"),
        (4, 2, 1, 2, "Medium", "Closed", D(2024, 2, 29), D(2024, 2, 29), 24, 23, "API Failure"),
        (5, 3, 2, 3, "Low", "Closed", D(2024, 4, 1), D(2024, 4, 2), 72, 47, "API Failure"),
        (6, 1, 1, 1, "High", "Open", D(2024, 4, 3), None, 8, None, "User Error"),
        (7, 4, 2, 4, "Low", "In Progress", D(2024, 4, 4), None, 72, None, "User Error"),
        (8, None, 2, 4, "Medium", "Closed", D(2024, 4, 5), D(2024, 4, 6), 24, 30, "User Error"),
    ]
    feedback = [(1, 1, 5, "positive"), (2, 2, 2, "negative"), (3, 3, 1, "negative"), (4, 5, 4, "positive"),
                (5, 5, None, None)]
    frames = {
        "customers": spark.createDataFrame(customers, tables.CUSTOMERS),
        "products": spark.createDataFrame(products, tables.PRODUCTS),
        "support_engineers": spark.createDataFrame(engineers, tables.ENGINEERS),
        "tickets": spark.createDataFrame(tickets, tables.TICKETS),
        "customer_feedback": spark.createDataFrame(feedback, tables.FEEDBACK),
        "ticket_updates": spark.createDataFrame([], tables.UPDATES),
    }
    return SupportTables.from_names(frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis(m):
    assert rows(kpi.sla_compliance(m)) == [(50.0,)]
    assert rows(kpi.csat_summary(m)) == [(3.0, 5, 2, 2)]
    assert rows(kpi.overdue_open_tickets(m, "2024-04-10")) == [(1,)]
    assert rows(kpi.sla_report(m, "Unknown")) == [("Unknown", 0, None, None, None, None)]
    assert rows(kpi.sla_report(m, "critical")) == [("critical", 2, 1, 1, 50.0, 4.5)]


def test_customer_groups_merge_by_name(m):
    top = rows(segments.top_customers(m))
    assert top[0] == ("Acme", "Banking", "Basic", 5, 1, 14.0)
    assert ("Birch, Oak and Co", "Telecom", "Enterprise", 1, 0, None) in top
    assert rows(segments.problem_products(m)) == [("Alpha", "v1.0", 5, 2, 40.0), ("Beta", "v2.1", 3, 0, 33.33)]
    assert rows(segments.service_by_plan(m)) == [("Basic", 4, 14.0, 50.0, 2.67), ("Premium", 2, 47.0, 100.0, 4.0)]
    assert rows(segments.at_risk_customers(m)) == [("Acme", "Banking", "Basic", 3, 2.67, 2)]


def test_ranks_keep_ties(m):
    ranking = {r.engineer_name: (r.overall_rank, r.rank_within_team) for r in trends.engineer_ranking(m).collect()}
    assert ranking == {"Eng A": (1, 1), "Eng B": (1, 1), "Eng C": (3, 3), "Eng D": (3, 1)}
    dense = {r.engineer_name: r.team_rank for r in trends.top_engineers_per_team(m).collect()}
    assert dense == {"Eng A": 1, "Eng B": 1, "Eng C": 2, "Eng D": 1}


def test_months_skip_gaps(m):
    trend = rows(trends.monthly_trend(m).select("month", "total_tickets", "prev_month_tickets", "mom_growth_pct"))
    assert trend == [("2024-01", 3, None, None), ("2024-02", 1, 3, -66.67), ("2024-04", 4, 1, 300.0)]
    assert [r.running_total for r in trends.monthly_running_total(m).collect()] == [3, 4, 8]


def test_hotspots_health_recurrence_and_summary(m):
    assert rows(trends.sla_breach_hotspots(m)) == [("API Failure", "Critical", 1, 1.0, 1),
                                                   ("API Failure", "High", 1, 16.0, 16)]
    health = rows(segments.customer_health(m).select("sla_compliance_pct", "avg_csat", "account_health"))
    assert health == [(50.0, 1.0, "Critical Account"), (33.33, 3.5, "Critical Account"), (100.0, 4.0, "Healthy")]
    assert rows(root_cause.recurring_incidents(m)) == [("Acme", "API Failure", 5, D(2024, 1, 5), D(2024, 4, 1), 87)]
    assert rows(root_cause.executive_incident_summary(m)) == [
        ("API Failure", 5, 2, 20.6, 2, 40.0, 3.0, "MONITOR CLOSELY")]


def test_rounding_is_half_away_from_zero_on_exact_quotients(spark):
    df = spark.createDataFrame([(201, 200, 23, 160, -1, 200)], "a long, b long, c long, d long, e long, f long")
    got = df.select(measures.exact_ratio("a", "b", 2), measures.percentage("c", "d"),
                    measures.exact_ratio("e", "f", 2), measures.exact_ratio("a", "e", 2),
                    measures.exact_ratio("a", F.lit(0), 2)).first()
    assert tuple(got) == (1.01, 14.38, -0.01, -201.0, None)


def test_unknown_and_null_priorities_sort_first(spark):
    t = spark.createDataFrame(
        [(1, "Low"), (2, None), (3, "Urgent"), (4, "Critical"), (5, "High")], "ticket_id long, priority string")
    m = SupportTables(tickets=t.selectExpr("ticket_id", "priority", "'Open' as status"), customers=t, products=t,
                      engineers=t, feedback=t, updates=t)
    assert [r.priority for r in kpi.tickets_by_priority(m).collect()] == [None, "Urgent", "Critical", "High", "Low"]


def test_linked_causes_ignore_nulls_spelling_and_repeats(spark, m):
    # (customer, cause, day) of made-up tickets; the first ticket comes twice.
    found = [(1, " Bug ", D(2024, 1, 1)), (1, "bug", D(2024, 1, 3)), (1, "Net", D(2024, 1, 7)), (1, "net", D(2024, 1, 8)),
             (2, "net", D(2024, 1, 8)), (2, "bug", D(2024, 1, 15)), (None, "bug", D(2024, 1, 8)), (1, None, D(2024, 1, 8)), (1, "bug", None)]
    given = [(i, who, None, None, None, None, day, None, None, None, cause) for i, (who, cause, day) in enumerate(found)]
    odd = m.replace(tickets=spark.createDataFrame([given[0], *given], tables.TICKETS))
    # Three weeks; bug hits the customers in 1 and 1 of them, net in 2 and 1: (1 * 2 + 1 * 1) / 3 to expect.
    assert rows(incidents.linked_root_causes(odd, min_weeks=1)) == [("bug", "net", 1, 1, 1.0, 1.0)]
    assert rows(incidents.linked_root_causes(odd, min_weeks=2)) == []
    assert rows(incidents.linked_root_causes(odd.replace(tickets=odd.tickets.limit(0)), min_weeks=1)) == []
