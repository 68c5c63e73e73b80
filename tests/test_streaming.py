"""Streaming jobs fed in several micro-batches, stopped and restarted half way, end equal to the
batch answer on the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ticketscope.operators import changefeed
from ticketscope.plans import dashboard, kpi
from ticketscope.sources import tables
from ticketscope.sources.tables import read_support_tables
from ticketscope.streaming import feeds
from ticketscope.streaming.sinks import VersionedTable

CHUNKS = 4


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_support_tables(spark, str(data_root / "odd"))


def _chunked_copy(spark, df, folder: str) -> list[str]:
    """Write ``df`` in arrival (file) order as CHUNKS Parquet folders, one per future micro-batch."""
    ordered = df.withColumn("_arrival", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_arrival", [i / CHUNKS for i in range(1, CHUNKS)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    paths = []
    for i in range(CHUNKS):
        part = ordered.where((F.col("_arrival") > edges[i]) & (F.col("_arrival") <= edges[i + 1])).drop("_arrival")
        path = os.path.join(folder, f"staged_{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_halves(spark, df, scratch, start, schema):
    """Feed the first half of the chunks, stop, then feed the rest on the same checkpoint."""
    staged = _chunked_copy(spark, df, os.path.join(scratch, "staged"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    for half in (staged[: CHUNKS // 2], staged[CHUNKS // 2:]):
        for i, path in enumerate(half):
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.link(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}_{name}"))
        src = feeds.read_stream(spark, inbox, schema, files_per_trigger=1)
        start(src, out, chk).awaitTermination()
    return out


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_ticket_state_equals_batch_state(spark, odd, scratch_dir):
    out = _run_in_two_halves(spark, odd.updates, scratch_dir,
                             lambda s, o, c: feeds.start_ticket_state(s, o, c), tables.UPDATES)
    got = VersionedTable(out, ["ticket_id"]).read(spark)
    want = changefeed.current_ticket_state(odd.updates)
    cols = ["ticket_id", "status", "engineer_id", "resolution_hours", "last_changed_at", "event_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_dedupe_writes_each_event_once(spark, odd, scratch_dir):
    out = _run_in_two_halves(spark, odd.updates, scratch_dir,
                             lambda s, o, c: feeds.start_dedupe_updates(s, o, c), tables.UPDATES)
    got = spark.read.schema(tables.UPDATES).parquet(out)
    assert _rows(got, got.columns) == _rows(odd.updates.distinct(), got.columns)


def test_stream_alerts_and_hourly_counts(spark, odd, scratch_dir):
    alerts_dir = os.path.join(scratch_dir, "alerts")
    out = _run_in_two_halves(spark, odd.updates, alerts_dir,
                             lambda s, o, c: feeds.start_sla_breach_alerts(s, odd.tickets, o, c), tables.UPDATES)
    got = spark.read.parquet(out)
    events = odd.updates.distinct().where((F.col("status") == "Closed") & F.col("resolution_hours").isNotNull())
    known = odd.tickets.dropDuplicates(["ticket_id"]).select("ticket_id", "sla_hours")
    want = events.join(known, "ticket_id").where(F.col("sla_hours") < F.col("resolution_hours"))
    assert _rows(got, ["update_id"]) == _rows(want, ["update_id"])

    hourly_dir = os.path.join(scratch_dir, "hourly")
    out = _run_in_two_halves(spark, odd.updates, hourly_dir,
                             lambda s, o, c: feeds.start_hourly_status_changes(s, o, c), tables.UPDATES)
    got = VersionedTable(out, []).read(spark)
    want = odd.updates.distinct().groupBy(F.date_trunc("hour", "changed_at").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("events"))
    assert _rows(got, ["window_start", "status", "events"]) == _rows(want, ["window_start", "status", "events"])


def test_stream_ticket_figures_equal_batch_figures(spark, odd, scratch_dir):
    cards_dir = os.path.join(scratch_dir, "cards")
    out = _run_in_two_halves(spark, odd.tickets, cards_dir,
                             lambda s, o, c: feeds.start_live_kpi_cards(s, o, c), tables.TICKETS)
    got = VersionedTable(out, []).read(spark).first()
    batch = dashboard.dashboard_executive_cards(odd).first()
    assert got.total_tickets == batch.total_tickets and got.open_tickets == batch.open_tickets
    assert got.sla_breaches == batch.sla_breaches
    assert got.sla_compliance_pct == kpi.sla_compliance(odd).first()[0]

    daily_dir = os.path.join(scratch_dir, "daily")
    out = _run_in_two_halves(spark, odd.tickets, daily_dir,
                             lambda s, o, c: feeds.start_daily_ticket_counts(s, o, c), tables.TICKETS)
    got = VersionedTable(out, []).read(spark)
    want = odd.tickets.where(F.col("created_date").isNotNull()).groupBy("created_date", "priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count(F.when((F.col("priority") == "Critical") & (F.col("status") == "Closed"), 1)).alias("critical_closed"))
    cols = ["created_date", "priority", "ticket_count", "critical_closed"]
    assert _rows(got, cols) == _rows(want, cols)


def test_table_stored_as_a_folder_of_parts_is_read_whole(spark, scratch_dir):
    from ticketscope.streaming.feeds import read_stream

    rows = spark.range(9)
    rows.repartition(3).write.parquet(f"{scratch_dir}/updates.parquet")
    stream = read_stream(spark, f"{scratch_dir}/updates.parquet", rows.schema)
    query = stream.writeStream.format("memory").queryName("folder_of_parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_of_parts").count() == 9


def test_a_batch_after_a_stop_keeps_earlier_rows(spark, scratch_dir):
    from ticketscope.streaming.sinks import VersionedTable

    table = VersionedTable(f"{scratch_dir}/state", ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    # A reader that knows of no version stands for a stop before the version was listed.
    table.latest_version = lambda _: None
    table.upsert(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    del table.latest_version
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (2, "c")]
