"""Round trips through CSV, Parquet archives, catalog tables and a database; loads that replace."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketscope.operators import incremental, quality
from ticketscope.sources import catalog, files, tables
from ticketscope.sources.tables import read_support_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_support_tables(spark, str(data_root / "odd"))


def _same_rows(a, b) -> bool:
    left = sorted(tuple(r) for r in a.collect())
    right = sorted(tuple(r) for r in b.collect())
    return left == right


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_customer_csv_round_trip_is_exact(spark, odd, scratch_dir, line_sep):
    # Made-up names for the test: commas, quotes, padding, non-Latin text, a NULL and an empty string.
    extra = spark.createDataFrame(
        [(90001, '  Padded, "Quoted" Co  ', None, "", "Enterprise"), (90002, "Ωmega Σystems", "Retail", "Japan", None)],
        tables.CUSTOMERS)
    customers = odd.customers.unionByName(extra)
    path = os.path.join(scratch_dir, "customers_csv")
    files.write_csv(customers, path, line_sep=line_sep)
    back = files.read_csv(spark, path, tables.CUSTOMERS)
    assert _same_rows(back, customers)
    assert back.where(F.col("subscription_plan").endswith("\r")).count() == 0


def test_csv_read_fails_on_malformed_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_name,industry,country,subscription_plan\nnot-a-number,A,B,C,D\n")
    with pytest.raises(Exception):
        files.read_csv(spark, path, tables.CUSTOMERS).collect()


def test_archive_replaces_only_rewritten_months(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    counts = {r.month: r.ticket_count for r in files.archive_tickets_by_month(odd.tickets, path).collect()}
    distinct = odd.tickets.distinct()
    assert sum(counts.values()) == distinct.count()
    assert None in counts
    one_month = odd.tickets.where(F.date_format("created_date", "yyyy-MM") == "2023-05").limit(3)
    again = {r.month: r.ticket_count for r in files.archive_tickets_by_month(one_month, path).collect()}
    assert again["2023-05"] == 3
    assert {k: v for k, v in again.items() if k != "2023-05"} == {k: v for k, v in counts.items() if k != "2023-05"}


def test_load_replaces_and_keeps_rows_unchanged(spark, odd):
    db = f"load_{uuid.uuid4().hex[:8]}"
    first = {r.table_name: (r.rows_read, r.rows_written) for r in catalog.load_support_tables(odd, db).collect()}
    second = {r.table_name: (r.rows_read, r.rows_written) for r in catalog.load_support_tables(odd, db).collect()}
    assert first == second
    assert first["tickets"] == (odd.tickets.count(), odd.tickets.distinct().count())
    assert first["customers"][0] == first["customers"][1]
    assert _same_rows(spark.table(f"{db}.tickets"), odd.tickets.distinct())
    assert spark.table(f"{db}.validation_report").count() == 25
    listing = catalog.create_support_schema(spark, db).collect()
    assert {(r.table_name, r.column_name, r.data_type, r.position) for r in listing if r.table_name == "products"} \
        == {("products", "product_id", "bigint", 1), ("products", "product_name", "string", 2),
            ("products", "release_version", "string", 3)}


def test_bucketed_load_joins_feedback_without_shuffling_tickets(spark, odd):
    from ticketscope.plans import segments
    from ticketscope.sources.tables import tables_from_catalog

    db = f"bucketed_{uuid.uuid4().hex[:8]}"
    catalog.load_support_tables(odd, db, buckets=8)
    stored = tables_from_catalog(spark, db)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = segments.volume_by_industry(stored)
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            report.explain()
        plan = text.getvalue()
        assert "Bucketed: true" in plan
        assert "hashpartitioning(ticket_id" not in plan
        deduped = odd.replace(tickets=odd.tickets.distinct(), feedback=odd.feedback.distinct())
        assert sorted(map(tuple, report.collect()), key=repr) == \
            sorted(map(tuple, segments.volume_by_industry(deduped).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_strict_load_raises_before_writing(spark, odd):
    db = f"strict_{uuid.uuid4().hex[:8]}"
    with pytest.raises(quality.ValidationError):
        catalog.load_support_tables(odd, db, strict=True)
    assert not spark.catalog.databaseExists(db)


def test_append_is_safe_to_rerun(spark, odd):
    db = f"append_{uuid.uuid4().hex[:8]}"
    incremental.create_append_target(spark, db, "target", odd.tickets.schema)
    first = incremental.append_new_rows(odd.tickets, db, "target", "ticket_id")
    second = incremental.append_new_rows(odd.tickets, db, "target", "ticket_id")
    assert first == odd.tickets.distinct().count() and second == 0
    assert _same_rows(incremental.appended_rows(spark, db, "target"), odd.tickets.distinct())


def test_append_shows_all_rows_of_a_run_or_none(spark):
    db = f"append_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, name string")
    incremental.create_append_target(spark, db, "target", rows.schema)
    assert incremental.append_new_rows(rows, db, "target", "id") == 2
    assert incremental.append_new_rows(rows, db, "target", "id") == 0
    more = rows.union(spark.createDataFrame([(2, "c"), (3, "d")], rows.schema)).repartition(4)
    failing = more.withColumn("name", F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        incremental.append_new_rows(failing, db, "target", "id")
    # A stopped run can leave finished files in its folder; they are not part of the table.
    left = f"{catalog.table_folder(spark, f'{db}.target')}/load_id=stopped"
    more.write.parquet(left)
    assert _same_rows(incremental.appended_rows(spark, db, "target").where("id is not null"), rows.where("id = 1"))
    assert incremental.append_new_rows(more, db, "target", "id") == 2


@pytest.mark.parametrize("changed", [False, True])
def test_failed_write_leaves_the_old_rows(spark, changed):
    db = f"replace_{uuid.uuid4().hex[:8]}"
    catalog.save_table(spark.range(10), db, "numbers")
    before = spark.table(f"{db}.numbers")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error("stopped")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        catalog.save_table(bad.withColumn("more", F.lit(1)) if changed else bad, db, "numbers")
    assert spark.table(f"{db}.numbers").count() == 10
    after = spark.range(3).withColumn("more", F.lit(1)) if changed else spark.range(3)
    assert catalog.save_table(after, db, "numbers").count() == 3
    # A report that began on the old rows keeps them, and no helper tables are left.
    assert before.count() == 10
    assert [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] == ["numbers"]


def test_resolved_rows_of_pandas_reader_agree(data_root, spark):
    pdf = pd.read_parquet(data_root / "odd" / "products.parquet")
    df = tables.read_table(spark, str(data_root / "odd"), "products")
    assert df.count() == len(pdf)


def test_jobs_run_on_loaded_catalog_tables(spark, odd, data_root):
    from ticketscope import jobs

    db = f"jobs_{uuid.uuid4().hex[:8]}"
    catalog.load_support_tables(odd, db, buckets=4)
    from_catalog = jobs.sla_compliance_by_priority(spark, f"catalog:{db}").collect()
    deduped = odd.replace(tickets=odd.tickets.distinct())
    from ticketscope.plans import kpi
    assert from_catalog == kpi.sla_compliance_by_priority(deduped).collect()


def test_deduplicate_job_counts_match_the_written_tables(spark, odd, data_root):
    from ticketscope import jobs

    got = {r.table_name: (r.rows_in, r.rows_out, r.dropped)
           for r in jobs.deduplicate_raw_rows(spark, str(data_root / "odd")).collect()}
    want = {r.table_name: (r.rows_in, r.rows_out, r.dropped) for r in quality.dedup_counts(
        {"tickets": odd.tickets, "customer_feedback": odd.feedback, "ticket_updates": odd.updates}).collect()}
    assert got == want
    assert spark.table("ticketscope.tickets_distinct").count() == got["tickets"][1]


def test_csv_doubles_quotes_both_ways(spark, scratch_dir):
    from ticketscope.sources.files import read_csv, write_csv

    # Invented company names.
    names = spark.createDataFrame([(1, 'The "Old" Mill, Ltd'), (2, None), (3, "")], "id int, name string")
    write_csv(names.coalesce(1), f"{scratch_dir}/names")
    assert any('"The ""Old"" Mill, Ltd"' in r.value for r in spark.read.text(f"{scratch_dir}/names").collect())
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/names", names.schema).collect())) == sorted(map(tuple, names.collect()))


def test_dimensions_may_come_as_csv(spark, data_root, scratch_dir, odd):
    files.write_csv(odd.products, f"{scratch_dir}/products.csv")
    assert _same_rows(tables.read_table(spark, scratch_dir, "products"), odd.products)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_table(spark, scratch_dir, "tickets")
