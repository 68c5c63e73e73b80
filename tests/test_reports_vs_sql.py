"""Every report with a reference query returns the same rows, in the same order, as DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duckdb_over, normalise
from ticketscope import jobs
from ticketscope.plans import sql as reference_sql

NAMES = reference_sql.names()
UNORDERED = ["dashboard_executive_charts", "build_ticket_mart", "rebuild_ticket_history"]


def _without_zones(found):
    rows = []
    for r in found:
        rows.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    path = data_root / folder
    got_df = getattr(jobs, name)(spark, str(path))
    got = normalise(_without_zones(got_df.collect()))
    con = duckdb_over(path)
    rel = con.sql(reference_sql.load(name))
    want = normalise(_without_zones(rel.fetchall()))
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in rel.columns]
    if name in UNORDERED:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert got == want
