"""Physical plans of the reports: no Python in the hot path, and nothing but aggregated rows ever
funnelled into a single partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ticketscope import jobs
from ticketscope.plans import sql as reference_sql

REPORTS = reference_sql.names() + ["daily_open_backlog", "customer_incident_bursts", "current_ticket_state",
                                   "ticket_reassignments", "engineer_open_workload", "dashboard_customers",
                                   "dashboard_engineers", "dashboard_incidents", "approx_heavy_customers",
                                   "validate_support_tables"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _physical_plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _subtrees(lines, marker):
    """Yield the lines under each node whose line contains ``marker``."""
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            yield sub


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_is_jvm_only_and_never_funnels_raw_rows(spark, data_root, name):
    plan = _physical_plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for sub in _subtrees(lines, "SinglePartition"):
        before_scan = []
        for ln in sub:
            if re.search(r"Scan (parquet|ExistingRDD)", ln):
                break
            before_scan.append(ln)
        assert any(a in ln for ln in before_scan for a in AGGREGATES), "\n".join(sub)
