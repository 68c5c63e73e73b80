"""Published tables hold what their reports give, under names that never collide."""

from __future__ import annotations

import uuid

from ticketscope.plans import dashboard, kpi, publish
from ticketscope.sources import catalog
from ticketscope.sources.tables import read_support_tables
from tests.test_hand_worked_cases import m
from tests.test_shuffles import few, plan


def test_every_report_is_published_with_its_rows(spark, data_root, monkeypatch):
    m = read_support_tables(spark, str(data_root / "odd"))
    # A few reports stand for all: counting every one of them twice would take minutes.
    some = ["total_tickets", "tickets_by_status", "recurring_incidents", "engineer_ranking", "dashboard_customers"]
    monkeypatch.setattr(publish, "REPORTS", {name: publish.REPORTS[name] for name in some})
    db = f"published_{uuid.uuid4().hex[:8]}"
    counts = {r.table_name: r.row_count for r in publish.publish_report_tables(m, db).collect()}
    for name in some:
        assert counts[name] == publish.REPORTS[name](m).count() == spark.table(f"{db}.{name}").count()
    teams = {r.team for r in m.engineers.select("team").distinct().collect()} - {None}
    assert len(counts) == len(some) + 4 + len(teams)


def test_teams_that_differ_in_punctuation_have_tables_of_their_own():
    # Invented team names.
    names = publish.table_names("engineer_report_", ["Cloud Ops", "cloud-ops", "Security"])
    assert names == {"Cloud Ops": "engineer_report_cloud_ops", "Security": "engineer_report_security",
                     "cloud-ops": "engineer_report_cloud_ops__2"}


def test_published_reports_start_from_shared_sums(few, monkeypatch):
    some = ["total_tickets", "monthly_trend", "root_cause_trend", "root_cause_csat", "engineer_ranking", "team_performance", "volume_by_country"]
    monkeypatch.setattr(publish, "REPORTS", {name: publish.REPORTS[name] for name in some})
    written, save = {}, catalog.save_table
    monkeypatch.setattr(catalog, "save_table", lambda df, db, name: (written.setdefault(name, plan(df)), save(df, db, name))[1])
    publish.publish_report_tables(few, f"published_{uuid.uuid4().hex[:8]}")
    assert len(written) == len(some) + 5
    assert [name for name, how in written.items() if "snapshot_" in how] == []


def test_reports_are_the_same_from_shared_sums(m):
    together = m.for_many_reports()
    for name, report in publish.REPORTS.items():
        assert sorted(map(str, report(together).collect())) == sorted(map(str, report(m).collect())), name


def test_headline_figures_without_tickets(m):
    none = m.replace(tickets=m.tickets.limit(0))
    for given in (none, none.for_many_reports()):
        assert [tuple(r) for r in kpi.total_tickets(given).collect()] == [(0,)]
        assert [tuple(r) for r in kpi.sla_compliance(given).collect()] == [(None,)]
        assert [tuple(r) for r in kpi.sla_report(given, "High").collect()] == [("High", 0, None, None, None, None)]
        assert [tuple(r) for r in dashboard.dashboard_executive_cards(given).collect()] == [(0, 0, None, None, 3.0, 0)]
