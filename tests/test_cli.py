"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

import pytest

from ticketscope.__main__ import job_names, main


def test_list_and_run(spark, data_root, scratch_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "customer_health" in listed
    out = os.path.join(scratch_dir, "by_priority")
    assert main(["run", "sla_compliance_by_priority", "--tables", str(data_root / "sf0.001"), "--output", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["priority", "total_tickets", "met_sla", "breached_sla", "compliance_pct"]
    assert stored.count() > 0


def test_arguments_reach_the_job(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    assert main(["run", "sla_report", "--tables", tables, "--priority", "High", "--output", f"{scratch_dir}/high"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/high").first().priority_filter == "High"
    assert main(["run", "top_customers", "--tables", tables, "--limit", "3", "--output", f"{scratch_dir}/top"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 3
    with pytest.raises(SystemExit):
        main(["run", "total_tickets", "--tables", tables, "--priority", "High"])
