"""Job entry points: each reads the support tables and runs one report or job.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` is a
folder holding ``<table>.parquet`` for the six support tables, or
``catalog:<database>`` for tables stored by ``load_support_tables`` (whose
ticket-keyed tables are bucketed on ticket_id, so feedback joins tickets
without a shuffle).  Further arguments have the job's defaults.  Streaming jobs need a folder, since they read files as they arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.functions.measures import is_closed
from ticketscope.operators import changefeed, generate, history, incremental, numbering, quality, sampling, sketches
from ticketscope.operators.rollup import distinct_rows
from ticketscope.plans import (
    comments,
    dashboard,
    incidents,
    kpi,
    mart,
    models,
    operations,
    publish,
    root_cause,
    segments,
    service_levels,
    trends,
    waiting,
)
from ticketscope.sources import catalog, database, files, storage, tables
from ticketscope.sources.tables import read_support_tables
from ticketscope.streaming import feeds
from ticketscope.streaming.sinks import VersionedTable


CATALOG_PREFIX = "catalog:"


def _m(spark: SparkSession, tables_dir: str):
    storage.checkpoint_root(spark)
    if tables_dir.startswith(CATALOG_PREFIX):
        return tables.tables_from_catalog(spark, tables_dir[len(CATALOG_PREFIX):])
    return read_support_tables(spark, tables_dir)


# Headline KPIs
def total_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.total_tickets(_m(spark, tables_dir))


def tickets_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.tickets_by_status(_m(spark, tables_dir))


def sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.sla_compliance(_m(spark, tables_dir))


def sla_compliance_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.sla_compliance_by_priority(_m(spark, tables_dir))


def resolution_time_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.resolution_time_by_priority(_m(spark, tables_dir))


def csat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.csat_summary(_m(spark, tables_dir))


def tickets_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.tickets_by_priority(_m(spark, tables_dir))


def overdue_open_tickets(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return kpi.overdue_open_tickets(_m(spark, tables_dir), as_of)


def sla_report(spark: SparkSession, tables_dir: str, priority: str = "Critical") -> DataFrame:
    """The SLA report for tickets of one priority."""
    return kpi.sla_report(_m(spark, tables_dir), priority)


# Customer, product, engineer and team reports
def top_customers(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return segments.top_customers(_m(spark, tables_dir), limit=limit)


def problem_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.problem_products(_m(spark, tables_dir))


def volume_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.volume_by_industry(_m(spark, tables_dir))


def service_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.service_by_plan(_m(spark, tables_dir))


def engineer_performance(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return segments.engineer_performance(_m(spark, tables_dir), limit=limit)


def team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.team_performance(_m(spark, tables_dir))


def at_risk_customers(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return segments.at_risk_customers(_m(spark, tables_dir), limit=limit)


def volume_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.volume_by_country(_m(spark, tables_dir))


def customer_health(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return segments.customer_health(_m(spark, tables_dir), limit=limit)


def engineer_breach_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.engineer_breach_index(_m(spark, tables_dir))


def engineer_report(spark: SparkSession, tables_dir: str, team: str = "Service Desk") -> DataFrame:
    """The engineer report for one team."""
    return segments.engineer_report(_m(spark, tables_dir), team)


# Rankings and trends
def engineer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.engineer_ranking(_m(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_trend(_m(spark, tables_dir))


def monthly_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_running_total(_m(spark, tables_dir))


def top_engineers_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_engineers_per_team(_m(spark, tables_dir))


def sla_breach_hotspots(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return trends.sla_breach_hotspots(_m(spark, tables_dir), limit=limit)


def monthly_trend_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_trend_by_priority(_m(spark, tables_dir))


def monthly_sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sla_compliance(_m(spark, tables_dir))


def monthly_csat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_csat(_m(spark, tables_dir))


def engineer_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.engineer_monthly_scorecard(_m(spark, tables_dir))


def monthly_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_resolution_hours(_m(spark, tables_dir))


def feedback_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.feedback_response_rate(_m(spark, tables_dir))


# Root cause
def root_cause_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_frequency(_m(spark, tables_dir))


def root_cause_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_by_priority(_m(spark, tables_dir))


def root_cause_breach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_breach_rate(_m(spark, tables_dir))


def root_cause_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_trend(_m(spark, tables_dir))


def root_cause_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_mom_growth(_m(spark, tables_dir))


def product_root_cause_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.product_root_cause_matrix(_m(spark, tables_dir))


def recurring_incidents(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return root_cause.recurring_incidents(_m(spark, tables_dir), limit=limit)


def fix_failure_rate(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return root_cause.fix_failure_rate(_m(spark, tables_dir), days)


def root_cause_csat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.root_cause_csat(_m(spark, tables_dir))


def executive_incident_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return root_cause.executive_incident_summary(_m(spark, tables_dir))


# Dashboard datasets
def dashboard_executive_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_executive_cards(_m(spark, tables_dir))


def dashboard_executive_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_executive_charts(_m(spark, tables_dir))


def dashboard_customers(spark: SparkSession, tables_dir: str, plans: list[str] | None = None) -> DataFrame:
    return dashboard.dashboard_customers(_m(spark, tables_dir), plans)


def dashboard_engineers(spark: SparkSession, tables_dir: str, teams: list[str] | None = None) -> DataFrame:
    return dashboard.dashboard_engineers(_m(spark, tables_dir), teams)


def dashboard_slicer_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_slicer_cube(_m(spark, tables_dir))


def dashboard_incidents(spark: SparkSession, tables_dir: str, priorities: list[str] | None = None) -> DataFrame:
    return dashboard.dashboard_incidents(_m(spark, tables_dir), priorities)


# ---------------------------------------------------------------------------
# Jobs that write results.  Tables go to the REPORT_DATABASE catalog database;
# scratch data, models and streaming progress go under the session's shared
# checkpoint folder (spark.checkpoint.dir).
# ---------------------------------------------------------------------------

REPORT_DATABASE = "ticketscope"
AGING_AS_OF = "2024-12-31"


def score_all_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account health of every customer, written as ``ticketscope.account_health``."""
    scored = segments.score_all_accounts(_m(spark, tables_dir))
    return catalog.save_table(scored, REPORT_DATABASE, "account_health").orderBy("customer_id")


# Operations
def open_ticket_aging(spark: SparkSession, tables_dir: str, as_of: str = AGING_AS_OF) -> DataFrame:
    return operations.open_ticket_aging(_m(spark, tables_dir), as_of)


def backlog_by_team(spark: SparkSession, tables_dir: str, as_of: str = AGING_AS_OF) -> DataFrame:
    return operations.backlog_by_team(_m(spark, tables_dir), as_of)


def daily_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.daily_open_backlog(_m(spark, tables_dir))


def engineer_open_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.engineer_open_workload(_m(spark, tables_dir))


def customer_incident_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.customer_incident_bursts(_m(spark, tables_dir))


def duplicate_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customer_names(_m(spark, tables_dir).customers)


def ticket_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.ticket_reassignments(_m(spark, tables_dir).updates)


def engineer_reassignment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.engineer_reassignment_rate(_m(spark, tables_dir).updates)


def current_ticket_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.current_ticket_state(_m(spark, tables_dir).updates)


def resolution_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waiting.resolution_time_curve(_m(spark, tables_dir))


def _openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(tables.OPENINGS).parquet(tables.table_path(tables_dir, "ticket_openings"))


def measure_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response and solution times by the clock; needs ``ticket_openings.parquet`` beside the other tables."""
    return waiting.measure_response_times(_m(spark, tables_dir), _openings(spark, tables_dir))


def dispatch_waiting_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.dispatch_waiting_tickets(_m(spark, tables_dir))


def detect_incident_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.detect_incident_spikes(_m(spark, tables_dir))


def linked_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.linked_root_causes(_m(spark, tables_dir))


def complaint_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.complaint_phrases(_m(spark, tables_dir))


# Approximate answers and samples
def approx_resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_resolution_percentiles(_m(spark, tables_dir).tickets)


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(_m(spark, tables_dir).tickets)


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_customers(_m(spark, tables_dir).tickets)


def sampled_csat_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sampled_mean_estimate(_m(spark, tables_dir).feedback, fraction=0.1, seed=42)


SAMPLE_SIZE = 1000


def sample_closed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 distinct Closed tickets drawn with seed 42."""
    return sampling.sample_closed_tickets(_m(spark, tables_dir).tickets, SAMPLE_SIZE, seed=42)


def assign_feedback_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New consecutive feedback keys from 1, in (ticket_id, feedback_id) order."""
    fb = _m(spark, tables_dir).feedback.distinct().select("feedback_id", "ticket_id")
    order = [F.col("ticket_id").asc_nulls_first(), F.col("feedback_id").asc()]
    return numbering.number_rows(fb, order, out="new_id", start=1)


# Learned scores
def predict_feedback_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.job_folder(spark, "satisfaction_model")
    return models.predict_feedback_satisfaction(_m(spark, tables_dir).feedback, model_path=path)


def predict_sla_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.job_folder(spark, "breach_model")
    return models.predict_sla_breach(_m(spark, tables_dir), model_path=path)


def forecast_daily_tickets(spark: SparkSession, tables_dir: str, horizon: int = 56) -> DataFrame:
    return models.forecast_daily_tickets(_m(spark, tables_dir), horizon)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(_m(spark, tables_dir))


# Generation
LEAST_DIMENSION_ROWS = (500, 20, 50)


def generate_dimension_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate customers, products and engineers, at least 500, 20 and 50 and as many as given; write all three."""
    m = _m(spark, tables_dir)
    given = (df.count() for df in (m.customers, m.products, m.engineers))
    n_c, n_p, n_e = map(max, given, LEAST_DIMENSION_ROWS)
    catalog.save_table(generate.generate_products(spark, n_p), REPORT_DATABASE, "generated_products")
    catalog.save_table(generate.generate_engineers(spark, n_e), REPORT_DATABASE, "generated_support_engineers")
    return catalog.save_table(generate.generate_customers(spark, n_c), REPORT_DATABASE, "generated_customers")


def generate_tickets(spark: SparkSession, tables_dir: str, rows: int = 100_000) -> DataFrame:
    """Generate tickets keyed to the given dimensions; write them."""
    m = _m(spark, tables_dir)
    t = generate.generate_tickets(spark, m.customers, m.products, m.engineers, rows=rows, seed=42)
    return catalog.save_table(t, REPORT_DATABASE, "generated_tickets")


def generate_feedback(spark: SparkSession, tables_dir: str, rows: int | None = None) -> DataFrame:
    """Generate feedback on ``rows`` of the given Closed tickets (25,000, or all if there are fewer); write it."""
    tickets = _m(spark, tables_dir).tickets
    if rows is None:
        rows = min(25_000, tickets.where(is_closed()).agg(F.count_distinct("ticket_id")).first()[0])
    fb = generate.generate_feedback(tickets, rows=rows, seed=42)
    return catalog.save_table(fb, REPORT_DATABASE, "generated_customer_feedback")


# Loading, validation and cleaning
def create_support_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = _m(spark, tables_dir).by_name()
    return catalog.create_support_schema(spark, LOAD_DATABASE, {n: df.schema for n, df in frames.items()})


LOAD_DATABASE = "support_analytics"


def load_support_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into ``support_analytics``, ticket-keyed tables bucketed on ticket_id like the shuffles."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return catalog.load_support_tables(_m(spark, tables_dir), LOAD_DATABASE, buckets=buckets)


def read_dimension_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers written as CSV with CRLF line ends and read back with the declared schema."""
    path = storage.job_folder(spark, "customers_csv")
    files.write_csv(_m(spark, tables_dir).customers, path, line_sep="\r\n")
    return files.read_csv(spark, path, tables.CUSTOMERS)


CSV_DATABASE = "support_csv"


def import_csv_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's ``<table>.csv`` files, all but the change feed, into the database ``support_csv``."""
    schemas = {name: schema for name, schema in tables.SCHEMAS.items() if name != "ticket_updates"}
    return catalog.import_csv_tables(spark, tables_dir, schemas, CSV_DATABASE)


def validate_support_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_support_tables(_m(spark, tables_dir))


def quarantine_bad_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split tickets: valid rows to ``tickets_clean``, rejected rows with reasons to ``tickets_quarantine``."""
    split = storage.stored_once(quality.quarantine_tickets(_m(spark, tables_dir)))
    catalog.save_table(split.where(F.col("reason").isNull()).drop("reason"), REPORT_DATABASE, "tickets_clean")
    catalog.save_table(split.where(F.col("reason").isNotNull()), REPORT_DATABASE, "tickets_quarantine")
    return split.select("ticket_id", "reason")


def quarantine_bad_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split feedback: valid rows to ``feedback_clean``, rejected rows with reasons to ``feedback_quarantine``."""
    split = storage.stored_once(quality.quarantine_feedback(_m(spark, tables_dir)))
    catalog.save_table(split.where(F.col("reason").isNull()).drop("reason"), REPORT_DATABASE, "feedback_clean")
    catalog.save_table(split.where(F.col("reason").isNotNull()), REPORT_DATABASE, "feedback_quarantine")
    return split.select("feedback_id", "reason")


# Row counts the original loader expects.
EXPECTED_ROWS = {"customers": 500, "products": 20, "support_engineers": 50, "tickets": 100_000,
                 "customer_feedback": 25_000}


def reconcile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_row_counts(_m(spark, tables_dir).by_name(), EXPECTED_ROWS)


def deduplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each fact table without whole-row repeats and count what was dropped.

    The kept rows are counted from the written tables, so the de-duplication runs once per table.
    """
    m = _m(spark, tables_dir)
    facts = {"tickets": m.tickets, "customer_feedback": m.feedback, "ticket_updates": m.updates}
    parts = []
    for name, df in facts.items():
        stored = catalog.save_table(distinct_rows(df, tables.KEYS[name]), REPORT_DATABASE, f"{name}_distinct")
        kept = stored.agg(F.count(F.lit(1))).scalar()
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("table_name"), "rows_in", kept.alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def clean_ticket_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise category spellings and write ``tickets_cleaned`` with all other columns unchanged."""
    cleaned = storage.stored_once(quality.clean_ticket_categories(_m(spark, tables_dir).tickets))
    catalog.save_table(cleaned.drop("changed"), REPORT_DATABASE, "tickets_cleaned")
    return cleaned.select("ticket_id", "priority", "status", "root_cause", "changed")


def check_resolved_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_resolved_dates(_m(spark, tables_dir).tickets)


# Change feed and incremental loads
def upsert_ticket_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into ``tickets_current``; unknown-ticket events go to ``ticket_updates_quarantine``."""
    m = _m(spark, tables_dir)
    merged = changefeed.merge_updates_into_tickets(m.tickets, m.updates)
    catalog.save_table(changefeed.unknown_ticket_updates(m.tickets, m.updates), REPORT_DATABASE,
                       "ticket_updates_quarantine")
    return catalog.save_table(merged, REPORT_DATABASE, "tickets_current")


def rebuild_ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each ticket with its period, written as ``ticketscope.ticket_history``.

    Needs ``ticket_openings.parquet`` beside the other tables.
    """
    found = history.ticket_history(_m(spark, tables_dir).updates, _openings(spark, tables_dir))
    return catalog.save_table(found, REPORT_DATABASE, "ticket_history")


def append_new_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append tickets twice into a fresh, empty target (the second run stands for a restart)."""
    m = _m(spark, tables_dir)
    target = f"tickets_appended_{uuid.uuid4().hex[:12]}"
    incremental.create_append_target(spark, REPORT_DATABASE, target, m.tickets.schema)
    for _ in range(2):
        incremental.append_new_rows(m.tickets, REPORT_DATABASE, target, "ticket_id")
    return incremental.appended_rows(spark, REPORT_DATABASE, target)


def export_tables_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five tables to the database named by ``ticketscope.jdbc.url`` (an embedded one if unset)."""
    url, props = _jdbc_target(spark)
    return database.export_support_tables(_m(spark, tables_dir), url, props, batch_size=1000)


def read_tables_from_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tickets in the configured database and read them back in parallel ticket_id ranges."""
    url, props = _jdbc_target(spark)
    return database.read_back_tickets(_m(spark, tables_dir), url, props)


def _jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    url = spark.conf.get("ticketscope.jdbc.url", None)
    if url:
        props = {k[len("ticketscope.jdbc."):]: v for k, v in spark.conf.getAll.items()
                 if k.startswith("ticketscope.jdbc.") and k != "ticketscope.jdbc.url"}
        return url, props
    # No database configured: an in-memory database private to this JVM.
    return (f"jdbc:derby:memory:ticketscope_{uuid.uuid4().hex[:12]};create=true",
            {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


def refresh_service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update, clean and store the tickets, bad ones apart, and report SLA compliance per team and priority."""
    return service_levels.refresh_service_levels(_m(spark, tables_dir), REPORT_DATABASE)


def build_ticket_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per ticket, written as ``ticketscope.ticket_mart``."""
    return catalog.save_table(mart.clustered(mart.ticket_mart(_m(spark, tables_dir))), REPORT_DATABASE, "ticket_mart")


def archive_tickets_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.job_folder(spark, "tickets_by_month")
    return files.archive_tickets_by_month(_m(spark, tables_dir).tickets, path)


def publish_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every report and dashboard dataset on one snapshot and write each as a table."""
    return publish.publish_report_tables(_m(spark, tables_dir), REPORT_DATABASE)


# Streaming
def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming query: one per core the cluster offers."""
    return spark.sparkContext.defaultParallelism


def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = storage.job_folder(spark, job)
    return f"{root}/result", f"{root}/checkpoint"


def stream_ticket_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_ticket_state")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "ticket_updates"), tables.UPDATES)
    feeds.start_ticket_state(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return VersionedTable(out, ["ticket_id"]).read(spark)


def stream_dedupe_ticket_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_dedupe_ticket_updates")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "ticket_updates"), tables.UPDATES)
    feeds.start_dedupe_updates(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return spark.read.schema(tables.UPDATES).parquet(out)


def stream_sla_breach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_sla_breach_alerts")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "ticket_updates"), tables.UPDATES)
    feeds.start_sla_breach_alerts(src, _m(spark, tables_dir).tickets, out, chk,
                                  state_partitions=_state_partitions(spark)).awaitTermination()
    return spark.read.parquet(out)


def stream_hourly_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_hourly_status_changes")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "ticket_updates"), tables.UPDATES)
    feeds.start_hourly_status_changes(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return VersionedTable(out, []).read(spark)


def stream_closures_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_closures_with_watermark")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "ticket_updates"), tables.UPDATES)
    feeds.start_closures_with_watermark(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return VersionedTable(out, []).read(spark)


def stream_live_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_live_kpi_cards")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "tickets"), tables.TICKETS)
    feeds.start_live_kpi_cards(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return VersionedTable(out, []).read(spark)


def stream_daily_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = _stream_folders(spark, "stream_daily_ticket_counts")
    src = feeds.read_stream(spark, tables.table_path(tables_dir, "tickets"), tables.TICKETS)
    feeds.start_daily_ticket_counts(src, out, chk, state_partitions=_state_partitions(spark)).awaitTermination()
    return VersionedTable(out, []).read(spark)
