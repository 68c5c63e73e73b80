"""Large tables are shuffled whole no more often than a job needs, and nothing large is broadcast."""

from __future__ import annotations

import os
import uuid

import pytest

from ticketscope.operators import changefeed, incremental, quality, rollup
from ticketscope.plans import incidents, publish
from ticketscope.sources import catalog, files, tables
from ticketscope.sources.tables import SupportTables


@pytest.fixture(scope="module")
def few(spark):
    """Invented rows: two copies of one ticket, and one more ticket."""
    rows = {name: [] for name in tables.SCHEMAS}
    one = (1, 1, 1, 1, "High", "Closed", None, None, 4, 5, "Bug")
    rows |= {"tickets": [one, one, (2, 1, 1, None, "Low", "Open", None, None, 4, None, "bug")],
             "customers": [(1, "A", "Retail", "Peru", "Basic")], "support_engineers": [(1, "B", "Cloud")],
             "customer_feedback": [(1, 1, 3, "fine")]}
    return SupportTables.from_names({n: spark.createDataFrame(rows[n], s) for n, s in tables.SCHEMAS.items()})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_file_without_line_breaks_is_read_by_many_tasks(spark, scratch_dir):
    names = spark.range(2000).selectExpr("id", "concat('a \"name\", ', id) AS name")
    files.write_csv(names.coalesce(1), f"{scratch_dir}/names")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = files.read_csv(spark, f"{scratch_dir}/names", names.schema, line_breaks=True)
        assert back.rdd.getNumPartitions() > 1
        assert sorted(back.collect()) == names.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_append_of_known_tickets_writes_nothing(spark, few):
    db = f"append_{uuid.uuid4().hex[:8]}"
    incremental.create_append_target(spark, db, "t", few.tickets.schema)
    assert [incremental.append_new_rows(few.tickets, db, "t", "ticket_id") for _ in range(2)] == [2, 0]
    folder = catalog.table_folder(spark, f"`{db}`.`t`").removeprefix("file:")
    assert len([f for f in os.listdir(folder) if f.startswith(incremental.LOAD)]) == 1


def test_cleaning_shuffles_whole_tickets_once(few):
    assert plan(quality.clean_ticket_categories(few.tickets)).count("Exchange hashpartitioning") == 1


def test_bucketed_load_shuffles_each_table_once(few, monkeypatch):
    written, replace = {}, catalog.replace_table_rows
    monkeypatch.setattr(catalog, "replace_table_rows", lambda df, db, name: (written.setdefault(name, df), replace(df, db, name)))
    catalog.load_support_tables(few, f"load_{uuid.uuid4().hex[:8]}", buckets=2)
    assert {plan(written[n]).count("Exchange hashpartitioning") for n in catalog.TICKET_KEYED} == {1}


def test_reports_of_a_snapshot_do_not_shuffle_tickets(few):
    with publish.snapshot(few, f"snapshot_{uuid.uuid4().hex[:8]}") as snap:
        joined = rollup.rated_tickets(snap.tickets.hint("merge"), snap.feedback)
        assert "Exchange hashpartitioning" not in plan(joined)
        assert joined.count() == 2


def test_distinct_rows_are_not_gathered_before_the_shuffle(few):
    found = rollup.distinct_rows(few.tickets, "ticket_id")
    assert "Aggregate" not in plan(found).split("Exchange")[-1]
    assert found.count() == 2


def test_quarantine_gathers_no_tickets_before_the_shuffle(few):
    split = quality.quarantine_tickets(few)
    assert "Aggregate" not in plan(split).split("Exchange hashpartitioning")[-1]


def test_merge_shuffles_tickets_before_dropping_copies(few):
    merged = changefeed.merge_updates_into_tickets(few.tickets, few.updates)
    tickets_side = plan(merged).split("Exchange hashpartitioning")[1]
    assert "Aggregate" not in tickets_side.split("Scan")[0]


def test_archive_shuffles_tickets_once(few):
    staged = files.gathered_by_month(few.tickets)
    assert plan(staged).count("Exchange") == 1
    assert staged.count() == 2


@pytest.mark.parametrize("joined", [rollup.rated_tickets, rollup.with_feedback_fanout])
def test_tickets_are_not_sorted_to_meet_their_ratings(spark, few, joined):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if feedback were too large to broadcast
    try:
        found = joined(few.tickets, few.feedback)
        assert "Sort" not in plan(found)
        assert [r.fb_rating_sum for r in found.orderBy("ticket_id").collect()][:2] == [3, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_linked_causes_are_paired_without_shuffling_tickets_again(few):
    assert "ticket_id" not in plan(incidents.linked_root_causes(few))
