"""Structured Streaming jobs over the ticket change feed and the ticket rows.

Each ``start_*`` function takes a streaming DataFrame and storage folders and
returns the running query; progress (offsets and operator state) lives in the
checkpoint folder, so a query restarted on the same folders resumes where it
stopped without losing or repeating events.

Redelivered events are dropped with streaming de-duplication on update_id.  By
default no event is ever dropped for being late, so the de-duplication state
holds every id seen (use the RocksDB state store for large feeds).  Passing
``late_bound`` (for example ``"74 hours"``, above the feed's 72-hour worst
case) instead de-duplicates on (update_id, changed_at) under a watermark, which
lets Spark expire old ids and keeps the state bounded, at the price of
dropping events that arrive later than the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketscope.functions.measures import CLOSED, breached_sla, count_when, is_closed, met_sla, percentage
from ticketscope.sources.storage import computed_once
from ticketscope.streaming.sinks import VersionedTable

# Bound that covers the feed's latest arrivals (72 hours), for callers who opt into bounded state.
LATE_EVENT_BOUND = "74 hours"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files in arrival order from a folder, whatever its name, or from one file given by its path."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _distinct_events(updates: DataFrame, late_bound: str | None = None) -> DataFrame:
    if late_bound is None:
        return updates.dropDuplicates(["update_id"])
    return updates.withWatermark("changed_at", late_bound).dropDuplicates(["update_id", "changed_at"])


def _run(writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; ``state_partitions`` fixes its number of state partitions on the first run
    (a restarted query keeps the number recorded in its checkpoint)."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if not state_partitions:
        return writer.start()
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_ticket_state(updates: DataFrame, state_root: str, checkpoint: str,
                       available_now: bool = True, late_bound: str | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Latest status, engineer and hours per ticket, upserted into a state table after each micro-batch."""
    per_ticket = _distinct_events(updates, late_bound).groupBy("ticket_id").agg(
        F.max(F.struct("changed_at", "update_id", "status", "engineer_id", "resolution_hours")).alias("_last"),
        F.count(F.lit(1)).alias("event_count"),
    ).select(
        "ticket_id",
        F.col("_last.status").alias("status"),
        F.col("_last.engineer_id").alias("engineer_id"),
        F.col("_last.resolution_hours").alias("resolution_hours"),
        F.col("_last.changed_at").alias("last_changed_at"),
        "event_count",
    )
    table = VersionedTable(state_root, ["ticket_id"])
    writer = per_ticket.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    return _run(writer, checkpoint, available_now, state_partitions)


def start_dedupe_updates(updates: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                         late_bound: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Each change event once, appended to a Parquet folder (the file sink commits exactly once per batch)."""
    writer = _distinct_events(updates, late_bound).writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(writer, checkpoint, available_now, state_partitions)


def start_sla_breach_alerts(updates: DataFrame, tickets: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True, late_bound: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """One alert per distinct closing event whose hours exceed the ticket's SLA, appended to a Parquet folder."""
    closing = updates.where((F.col("status") == CLOSED) & F.col("resolution_hours").isNotNull())
    events = _distinct_events(closing, late_bound).select("update_id", "ticket_id", "resolution_hours", "changed_at")
    # Repeats are removed before the stream starts, not again in every micro-batch.
    known = computed_once(tickets.where(F.col("sla_hours").isNotNull()).select(
        "ticket_id", "customer_id", "priority", "sla_hours").dropDuplicates(["ticket_id"]))
    alerts = events.join(known, "ticket_id", "inner").where(F.col("resolution_hours") > F.col("sla_hours")).select(
        "update_id", "ticket_id", "customer_id", "priority", "sla_hours", "resolution_hours",
        (F.col("resolution_hours") - F.col("sla_hours")).alias("hours_over"), "changed_at")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(writer, checkpoint, available_now, state_partitions)


def _hourly(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(F.window("changed_at", "1 hour").alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "events")


def start_hourly_status_changes(updates: DataFrame, state_root: str, checkpoint: str,
                                available_now: bool = True, late_bound: str | None = None,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Distinct events per hour of event time and status; late events still count (up to ``late_bound`` if set).

    Without a bound the window state grows with the number of hours and
    statuses seen, which the calendar keeps small.
    """
    counts = _hourly(_distinct_events(updates, late_bound), ["status"])
    table = VersionedTable(state_root, ["window_start", "status"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    return _run(writer, checkpoint, available_now, state_partitions)


def start_closures_with_watermark(updates: DataFrame, state_root: str, checkpoint: str, lateness: str = "2 hours",
                                  available_now: bool = True,
                                  state_partitions: int | None = None) -> StreamingQuery:
    """Closures per hour of event time; closures arriving later than ``lateness`` behind the stream are dropped."""
    closures = updates.where(F.col("status") == CLOSED).withWatermark("changed_at", lateness).dropDuplicates(
        ["update_id", "changed_at"])
    counts = _hourly(closures, []).withColumnRenamed("events", "closures")
    table = VersionedTable(state_root, ["window_start"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    return _run(writer, checkpoint, available_now, state_partitions)


def start_live_kpi_cards(tickets: DataFrame, state_root: str, checkpoint: str,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Running headline figures over the ticket stream, rewritten as one row after each micro-batch."""
    closed = is_closed()
    cards = tickets.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_when(F.col("status") == "Open").alias("open_tickets"),
        count_when(closed).alias("closed_tickets"),
        count_when(closed & breached_sla()).alias("sla_breaches"),
        count_when(closed & met_sla()).alias("_met"),
    ).select("total_tickets", "open_tickets", "closed_tickets", "sla_breaches",
             percentage("_met", "closed_tickets").alias("sla_compliance_pct"))
    table = VersionedTable(state_root, [])
    writer = cards.writeStream.outputMode("complete").foreachBatch(lambda df, bid: table.replace(df, bid))
    return _run(writer, checkpoint, available_now, state_partitions)


def start_daily_ticket_counts(tickets: DataFrame, state_root: str, checkpoint: str,
                              available_now: bool = True,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Tickets per creation day and priority; rows arriving weeks late still land in their own day."""
    counts = tickets.where(F.col("created_date").isNotNull()).groupBy("created_date", "priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        count_when((F.col("priority") == "Critical") & (F.col("status") == CLOSED)).alias("critical_closed"),
    )
    table = VersionedTable(state_root, ["created_date", "priority"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))
    return _run(writer, checkpoint, available_now, state_partitions)
