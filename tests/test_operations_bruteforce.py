"""Queries without reference SQL, checked against straightforward pandas versions on the odd sample
(NULLs, repeated rows, repeated keys, unknown spellings)."""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketscope import jobs
from ticketscope.operators import changefeed, history, quality, sessions
from ticketscope.plans import operations
from ticketscope.sources import tables
from ticketscope.sources.tables import read_support_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_support_tables(spark, str(data_root / "odd"))


@pytest.fixture(scope="module")
def pdf(data_root):
    folder = data_root / "odd"
    return {n: pd.read_parquet(folder / f"{n}.parquet") for n in
            ["tickets", "customers", "products", "support_engineers", "customer_feedback", "ticket_updates"]}


def _rows(df, cols=None):
    out = df.toPandas()
    return out[cols] if cols else out


def test_daily_open_backlog_matches_day_by_day_count(odd, pdf):
    got = _rows(operations.daily_open_backlog(odd)).set_index("day")
    t = pdf["tickets"][pdf["tickets"]["created_date"].notna()]
    days = pd.date_range(t["created_date"].min(), t["created_date"].max()).date
    assert list(got.index) == list(days)
    created, resolved = t["created_date"], t["resolved_date"]
    for day in [days[0], days[10], days[len(days) // 2], days[-1]]:
        assert got.loc[day, "opened"] == (created == day).sum()
        assert got.loc[day, "resolved"] == (resolved == day).sum()
        backlog = ((created <= day) & (resolved.isna() | (resolved > day))).sum()
        assert got.loc[day, "open_backlog"] == backlog


def test_open_ticket_aging_sums_to_overdue(odd):
    from ticketscope.plans import kpi
    aging = _rows(operations.open_ticket_aging(odd, "2024-12-31"))
    old = aging[aging["age_band"].isin(["8-30", "31-90", "91+"])]["open_tickets"].sum()
    overdue = kpi.overdue_open_tickets(odd, "2024-12-31", 8).first()[0]
    assert old == overdue
    assert set(aging["age_band"]) <= {"0-1", "2-7", "8-30", "31-90", "91+"}


def test_customer_incident_bursts_match_sequential_scan(odd, pdf):
    got = _rows(sessions.customer_incident_bursts(odd.tickets, 7, 5))
    t = pdf["tickets"].dropna(subset=["customer_id", "created_date"]).sort_values(["customer_id", "created_date"])
    want = []
    for cid, g in t.groupby("customer_id"):
        rows = list(g[["created_date", "root_cause"]].itertuples(index=False))
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or (rows[i].created_date - rows[i - 1].created_date).days > 7:
                chunk = rows[start:i]
                if len(chunk) >= 5:
                    causes = {r.root_cause for r in chunk if r.root_cause is not None}
                    want.append((cid, chunk[0].created_date, chunk[-1].created_date, len(chunk), len(causes)))
                start = i
    got_rows = sorted(tuple(r) for r in got.itertuples(index=False))
    assert got_rows == sorted(want)


def test_current_state_and_reassignments_match_pandas(odd, pdf):
    u = pdf["ticket_updates"].drop_duplicates(subset=["update_id"])
    u = u.sort_values(["ticket_id", "changed_at", "update_id"])
    latest = u.groupby("ticket_id").tail(1).set_index("ticket_id")
    got = _rows(changefeed.current_ticket_state(odd.updates)).set_index("ticket_id")
    assert len(got) == u["ticket_id"].nunique()
    assert (got["status"] == latest["status"].reindex(got.index)).all()
    assert (got["event_count"] == u.groupby("ticket_id")["update_id"].nunique().reindex(got.index)).all()

    moved = {}
    for tid, g in u[u["engineer_id"].notna()].groupby("ticket_id"):
        engs = list(g["engineer_id"])
        n = sum(1 for a, b in zip(engs, engs[1:]) if a != b)
        if n:
            moved[tid] = (n, len(set(engs)), engs[0], engs[-1])
    got_r = {r.ticket_id: (r.reassignments, r.distinct_engineers, r.first_engineer_id, r.last_engineer_id)
             for r in changefeed.ticket_reassignments(odd.updates).collect()}
    assert got_r == moved


def test_engineer_open_workload_counts_distinct_tickets(odd, pdf):
    got = _rows(operations.engineer_open_workload(odd)).set_index("engineer_id")
    t = pdf["tickets"].drop_duplicates()
    t = t[t["status"].isin(["Open", "In Progress"]) & t["engineer_id"].notna()]
    assert len(got) == len(pdf["support_engineers"])
    for eid in list(got.index)[:10]:
        mine = t[t["engineer_id"] == eid]
        assert got.loc[eid, "open_tickets"] == mine[mine["status"] == "Open"]["ticket_id"].nunique()
        assert got.loc[eid, "in_progress_tickets"] == mine[mine["status"] == "In Progress"]["ticket_id"].nunique()


@pytest.mark.parametrize("teams", [["Security"], None, []])
def test_waiting_tickets_go_one_by_one_to_the_least_loaded(odd, pdf, teams):
    engineers = odd.engineers if teams is None else odd.engineers.where(F.col("team").isin(teams))
    got = {tuple(r) for r in operations.dispatch_waiting_tickets(odd.replace(engineers=engineers)).collect()}
    t = pdf["tickets"].drop_duplicates()
    t = t[t["status"].isin(["Open", "In Progress"])]
    held = t["engineer_id"].value_counts()
    loads = [(int(held.get(r.engineer_id, 0)), r.engineer_id) for r in engineers.collect()]
    heapq.heapify(loads)
    order = {p: i for i, p in enumerate(["Critical", "High", "Medium", "Low"])}
    waiting = [(order.get(r.priority, 4), r.created_date or dt.date.max, r.ticket_id, r.priority) for r in t.itertuples(index=False) if pd.isna(r.engineer_id)]
    want = set()
    for _, _, ticket_id, priority in sorted(waiting, key=lambda r: r[:3]):
        load, engineer = loads[0] if loads else (None, None)
        if loads:
            heapq.heapreplace(loads, (load + 1, engineer))
        want.add((ticket_id, priority, engineer, None if load is None else load + 1))
    assert got == want and len(want) > 50


def test_quarantine_tickets_first_failed_rule(odd, pdf):
    got = dict((r.ticket_id, r.reason) for r in quality.quarantine_tickets(odd).select("ticket_id", "reason").collect())
    t = pdf["tickets"].drop_duplicates()
    assert len(got) == len(t)
    cust, prod, eng = (set(pdf[n][k]) for n, k in
                       [("customers", "customer_id"), ("products", "product_id"), ("support_engineers", "engineer_id")])

    def reason(r):
        if r.priority not in ("Critical", "High", "Medium", "Low"):
            return "bad_priority"
        if r.status not in ("Open", "In Progress", "Closed"):
            return "bad_status"
        if r.status == "Closed" and pd.isna(r.resolution_hours):
            return "missing_hours"
        if not pd.isna(r.customer_id) and r.customer_id not in cust:
            return "orphan_customer"
        if not pd.isna(r.product_id) and r.product_id not in prod:
            return "orphan_product"
        if not pd.isna(r.engineer_id) and r.engineer_id not in eng:
            return "orphan_engineer"
        return None

    want = {r.ticket_id: reason(r) for r in t.itertuples(index=False)}
    assert got == want
    assert any(v == "orphan_customer" for v in want.values())


def test_validate_counts_planted_violations(odd, pdf):
    got = {(r.table_name, r.column_name, r.rule): r.violations
           for r in quality.validate_support_tables(odd).collect()}
    fb = pdf["customer_feedback"]
    assert got[("customer_feedback", "rating", "rating_range")] == \
        (fb["rating"].notna() & ~fb["rating"].between(1, 5)).sum()
    t = pdf["tickets"]
    assert got[("tickets", "ticket_id", "primary_key")] == len(t) - t["ticket_id"].nunique()
    orphan = t["customer_id"].notna() & ~t["customer_id"].isin(set(pdf["customers"]["customer_id"]))
    assert got[("tickets", "customer_id", "foreign_key")] == orphan.sum()
    names = pdf["customers"]["customer_name"]
    assert got[("customers", "customer_name", "string_length")] == (names.str.len() > 100).sum()
    assert len(got) == 25


def test_clean_categories_and_resolved_dates(odd, pdf):
    cleaned = _rows(quality.clean_ticket_categories(odd.tickets))
    assert cleaned["ticket_id"].is_unique
    assert set(cleaned["priority"].dropna()) <= {"Critical", "High", "Medium", "Low", "Urgent"}
    assert set(cleaned["status"].dropna()) <= {"Open", "In Progress", "Closed"}
    raw = pdf["tickets"]["root_cause"].dropna().str.strip()
    assert cleaned["root_cause"].dropna().str.lower().nunique() == cleaned["root_cause"].dropna().nunique()
    assert set(cleaned["root_cause"].dropna()) <= set(raw)

    bad = _rows(quality.check_resolved_dates(odd.tickets))
    t = pdf["tickets"].drop_duplicates()
    exp = [c + dt.timedelta(days=int(h // 24)) if not (pd.isna(c) or pd.isna(h)) else None
           for c, h in zip(t["created_date"], t["resolution_hours"])]
    differs = [not ((pd.isna(a) and b is None) or (not pd.isna(a) and b is not None and a == b))
               for a, b in zip(t["resolved_date"], exp)]
    assert len(bad) == sum(differs)


def test_duplicate_names_and_dedup_counts(odd, pdf):
    dup = _rows(quality.duplicate_customer_names(odd.customers))
    counts = pdf["customers"].groupby("customer_name")["customer_id"].nunique()
    assert set(dup["customer_name"]) == set(counts[counts > 1].index)
    assert all(list(ids) == sorted(ids) for ids in dup["customer_ids"])
    dd = {r.table_name: (r.rows_in, r.rows_out, r.dropped)
          for r in quality.dedup_counts({"tickets": odd.tickets, "customer_feedback": odd.feedback}).collect()}
    t = pdf["tickets"]
    assert dd["tickets"] == (len(t), len(t.drop_duplicates()), len(t) - len(t.drop_duplicates()))


def test_upsert_matches_pandas_merge(odd, pdf):
    merged = _rows(changefeed.merge_updates_into_tickets(odd.tickets, odd.updates)).set_index("ticket_id")
    t = pdf["tickets"].drop_duplicates().set_index("ticket_id")
    u = pdf["ticket_updates"].drop_duplicates().sort_values(["ticket_id", "changed_at", "update_id"])
    latest = u.groupby("ticket_id").tail(1).set_index("ticket_id")
    assert merged.index.is_unique and len(merged) == len(t)
    touched = latest.index.intersection(t.index)
    assert (merged.loc[touched, "status"] == latest.loc[touched, "status"]).all()
    untouched = t.index.difference(latest.index)[:200]
    assert (merged.loc[untouched, "status"].fillna("<null>") == t.loc[untouched, "status"].fillna("<null>")).all()
    closed = latest.loc[touched][latest.loc[touched, "status"] == "Closed"].index
    assert (merged.loc[closed, "resolution_hours"].fillna(-1) == latest.loc[closed, "resolution_hours"].fillna(-1)).all()


def test_feedback_keys_are_consecutive_in_order(spark, data_root):
    got = jobs.assign_feedback_keys(spark, str(data_root / "odd")).toPandas()
    fb = pd.read_parquet(data_root / "odd" / "customer_feedback.parquet").drop_duplicates()
    assert len(got) == len(fb)
    assert sorted(got["new_id"]) == list(range(1, len(fb) + 1))
    ordered = got.sort_values("new_id")
    key = list(zip(ordered["ticket_id"].fillna(-1), ordered["feedback_id"]))
    assert key == sorted(key)


def test_reassignments_of_a_ticket_spread_over_many_days(spark):
    import random

    from ticketscope.sources import tables

    rng = random.Random(11)
    start = dt.datetime(2024, 3, 1)
    rows, engineer = [], 1
    # A made-up hot ticket: 3,000 events over 40 days, engineers switching at random, some at midnight.
    for i in range(3000):
        if rng.random() < 0.2:
            engineer = rng.choice([1, 2, 3, 4])
        at = start + dt.timedelta(minutes=20 * i) if i % 97 else start + dt.timedelta(days=i // 72)
        rows.append((i + 1, 7, "In Progress", None if i % 50 == 0 else engineer, None, at, "rest_api"))
    rows.append((1, 7, "In Progress", rows[0][3], None, rows[0][5], "rest_api"))  # a redelivered copy
    df = spark.createDataFrame(rows, tables.UPDATES)
    got = changefeed.ticket_reassignments(df).collect()
    ordered = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[5], r[0]))
    engs = [r[3] for r in ordered if r[3] is not None]
    moves = sum(1 for a, b in zip(engs, engs[1:]) if a != b)
    assert [(r.ticket_id, r.reassignments, r.distinct_engineers, r.first_engineer_id, r.last_engineer_id)
            for r in got] == [(7, moves, len(set(engs)), engs[0], engs[-1])]


def test_single_rule_checks_agree_with_the_full_report(odd):
    full = {(r.table_name, r.column_name, r.rule): r.violations for r in quality.validate_support_tables(odd).collect()}
    parts = {}
    for check in (quality.check_primary_keys, quality.check_not_null, quality.check_foreign_keys,
                  quality.check_rating_range, quality.check_string_lengths):
        parts.update({(r.table_name, r.column_name, r.rule): r.violations for r in check(odd).collect()})
    assert parts == full


def test_ticket_history_has_no_gaps_and_ends_in_the_current_state(spark, odd, data_root):
    openings = spark.read.schema(tables.OPENINGS).parquet(str(data_root / "odd" / "ticket_openings.parquet"))
    found = history.ticket_history(odd.updates, openings).toPandas().sort_values(["ticket_id", "valid_from"])
    following = found.groupby("ticket_id").valid_from.shift(-1)
    assert ((found.valid_to == following) | (found.valid_to.isna() & following.isna())).all()
    now = found[found.valid_to.isna()][["ticket_id", "status", "engineer_id"]]
    current = changefeed.current_ticket_state(odd.updates).toPandas().sort_values("ticket_id")[now.columns]
    assert now.astype(object).where(now.notna(), None).values.tolist() == current.astype(object).where(current.notna(), None).values.tolist()


def test_ticket_history_joins_equal_neighbours_across_days(spark):
    # Made-up events: one state kept over three days, two events at one moment, an opening after the first event.
    def at(day, hour=0):
        return dt.datetime(2024, 5, day, hour)

    events = [(1, 7, "In Progress", None, None, at(1, 9), "rest_api"), (2, 7, "In Progress", None, None, at(2), "rest_api"),
              (4, 7, "Closed", 5, 3, at(3), "rest_api"), (3, 7, "In Progress", 5, None, at(3), "rest_api"),
              (5, 8, "Closed", 5, 3, at(3), "rest_api")]
    updates = spark.createDataFrame(events + events[:2], tables.UPDATES)
    openings = spark.createDataFrame([(7, at(1), "email"), (7, at(1), "email"), (8, at(4), "email"), (9, at(1), None)], tables.OPENINGS)
    assert sorted(map(tuple, history.ticket_history(updates, openings).collect()), key=repr) == [
        (7, "Closed", 5, at(3), None), (7, "In Progress", None, at(1, 9), at(3)), (7, "Open", None, at(1), at(1, 9)),
        (8, "Closed", 5, at(3), None)]
    assert history.ticket_history(updates.limit(0), openings).isEmpty()
