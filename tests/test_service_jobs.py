"""Service levels, the ticket mart, the CSV import, the forecast and the slicer cube beyond their reference SQL."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ticketscope import jobs
from ticketscope.operators import quality
from ticketscope.plans import dashboard, root_cause, service_levels
from ticketscope.sources import catalog, files, tables
from ticketscope.sources.tables import read_support_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_support_tables(spark, str(data_root / "odd"))


def ticket(number, **values):
    """A made-up ticket row."""
    return tuple({"ticket_id": number, **values}.get(name) for name in tables.TICKETS.fieldNames())


def test_slicer_values_sum_to_all(odd):
    cube = dashboard.dashboard_slicer_cube(odd).toPandas()
    flags = list(dashboard.SLICERS.values())
    for slicer, flag in dashboard.SLICERS.items():
        others = [c for c in [*dashboard.SLICERS, *flags] if c not in (slicer, flag)]
        sums = cube.groupby([flag, *others], dropna=False).total_tickets.sum()
        assert (sums[True] == sums[False]).all()
    whole = cube[cube[flags].all(axis=1)]
    assert whole.total_tickets.tolist() == [odd.tickets.select("ticket_id").distinct().count()]


def test_expected_breaches_sum_to_breaches(spark, data_root):
    sums = jobs.engineer_breach_index(spark, str(data_root / "odd")).agg(F.sum("breaches"), F.sum("expected_breaches")).first()
    assert sums[0] > 0 and sums[1] == pytest.approx(sums[0])


def test_a_ticket_dated_after_its_own_fix_is_no_failure_of_it(spark, odd):
    day, same = dt.date(2024, 5, 1), {"customer_id": 1, "product_id": 1, "root_cause": "Disk"}

    def fixed(number, opened, resolved):
        return ticket(number, status="Closed", created_date=day + dt.timedelta(opened), resolved_date=day + dt.timedelta(resolved), **same)

    def found(*rows):
        m = odd.replace(tickets=spark.createDataFrame(rows, tables.TICKETS))
        return [tuple(r)[2:] for r in root_cause.fix_failure_rate(m).collect()]

    assert found(fixed(1, 3, 0)) == [(1, 0, 0.0, None, 0)]
    assert found(fixed(1, 3, 0), ticket(2, created_date=day + dt.timedelta(7), **same)) == [(1, 1, 100.0, 7.0, 1)]
    assert found(fixed(1, 3, 0), ticket(2, created_date=day + dt.timedelta(3), **same)) == [(1, 1, 100.0, 3.0, 1)]
    assert found(fixed(1, 0, 0), ticket(2, created_date=day + dt.timedelta(31), **same)) == [(1, 0, 0.0, None, 0)]


def test_clean_and_bad_tickets_change_together_or_not_at_all(spark, odd, monkeypatch):
    db = f"service_{uuid.uuid4().hex[:8]}"

    def stored():
        names = (service_levels.CLEAN, service_levels.BAD)
        return [sorted(r.ticket_id for r in spark.table(f"{db}.{n}").collect()) for n in names]

    service_levels.refresh_service_levels(odd, db).collect()
    clean, bad = stored()
    assert len(clean) + len(bad) == odd.tickets.select("ticket_id").distinct().count() and bad
    assert {r.reason for r in spark.table(f"{db}.{service_levels.BAD}").select("reason").distinct().collect()} <= {
        "bad_priority", "bad_status", "missing_hours"}
    fewer = odd.replace(tickets=odd.tickets.where("ticket_id % 2 = 0"))
    broken = service_levels.current_tickets(fewer).withColumn(
        "priority", F.when(F.col("ticket_id") % 100 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("priority")))
    with pytest.raises(Exception, match="stopped"):
        service_levels.publish_tickets(broken, db)
    assert stored() == [clean, bad]
    for _ in range(2):
        service_levels.refresh_service_levels(fewer, db).collect()
        assert stored() == [[t for t in clean if t % 2 == 0], [t for t in bad if t % 2 == 0]]


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_csv_import_keeps_every_value(spark, data_root, scratch_dir, line_sep):
    # Made-up comments with all that CSV makes hard.
    hard = ['a,"b"', "two\nlines", "dos\r\nlines", "\ttab ", " both ends ", "", None, '"', '""', ",", "日本語 é", "\\", '\\"', "null", "'", "end\n", "#", "x" * 200_000]
    feedback = spark.createDataFrame([(i, i, 3, c) for i, c in enumerate(hard)] + [(0, 0, 3, hard[0])], tables.FEEDBACK)
    given = {"customer_feedback": feedback, "tickets": tables.read_table(spark, str(data_root / "odd"), "tickets")}
    for name, df in given.items():
        files.write_csv(df, f"{scratch_dir}/{name}.csv", line_sep)
    db = f"csv_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        counts = catalog.import_csv_tables(spark, scratch_dir, {n: tables.SCHEMAS[n] for n in given}, db)
        expected = [r for n, df in given.items() for r in catalog.column_counts(df, n).collect()]
        assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in expected}
    for name, df in given.items():
        assert df.exceptAll(spark.table(f"{db}.{name}")).isEmpty() and spark.table(f"{db}.{name}").exceptAll(df).isEmpty()


def test_generated_tables_have_their_least_sizes(spark, data_root):
    small = str(data_root / "sf0.001")
    assert jobs.generate_dimension_tables(spark, small).count() == 500
    assert spark.table(f"{jobs.REPORT_DATABASE}.generated_products").count() == max(20, tables.read_table(spark, small, "products").count())
    assert spark.table(f"{jobs.REPORT_DATABASE}.generated_support_engineers").count() == 50
    closed = tables.read_table(spark, small, "tickets").where("status = 'Closed'").select("ticket_id").distinct().count()
    assert jobs.generate_feedback(spark, small).count() == closed < 25_000
    assert jobs.generate_tickets(spark, small).count() == 100_000


def test_repeated_rows_do_not_tip_a_spelling(spark):
    rows = [ticket(1, root_cause="disk full")] * 5 + [ticket(2, root_cause="Disk Full"), ticket(3, root_cause="Disk Full ")]
    cleaned = quality.clean_ticket_categories(spark.createDataFrame(rows, tables.TICKETS)).collect()
    assert [r.root_cause for r in cleaned] == ["Disk Full"] * 3
