"""Outages and linked problems: days with far more tickets than usual, and causes that strike together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import count_when
from ticketscope.operators.quality import stripped
from ticketscope.operators.rollup import each_ticket_once
from ticketscope.sources.storage import stored_once
from ticketscope.sources.tables import SupportTables


def _caused(m: SupportTables, who: str) -> DataFrame:
    """Tickets once each with a cause in lower case without outer white space, a day, and a non-null ``who``."""
    known = m.tickets.dropna(subset=[who, "root_cause", "created_date"])
    tickets = each_ticket_once(known, "customer_id", "product_id", "root_cause", "created_date")
    return tickets.withColumn("root_cause", F.lower(stripped(F.col("root_cause"))))


def detect_incident_spikes(m: SupportTables, window: int = 28, factor: int = 3, min_tickets: int = 5) -> DataFrame:
    """Days on which a product had far more tickets of one cause than on the ``window`` days before.

    A spike has ``min_tickets`` tickets at least and lies more than ``factor`` standard
    deviations above the mean of those days, days without tickets included.  Tickets shrink to
    one row a day and customer first, so no window runs over more rows than the calendar has days.
    """
    tickets = _caused(m, "product_id")
    keys = ["product_id", "root_cause", "created_date"]
    daily = tickets.groupBy(*keys, "customer_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.sum("n").alias("tickets"), F.count("customer_id").alias("affected_customers"))
    before = Window.partitionBy("product_id", "root_cause").orderBy(F.unix_date("created_date")).rangeBetween(-window, -1)

    def whole(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(18,0)")

    n, total, squares = whole(F.col("tickets")), whole(F.sum("tickets").over(before)), whole(F.sum(F.col("tickets") * F.col("tickets")).over(before))
    # Both sides times the window are whole numbers, so the comparison is exact.
    above, spread = n * window - total, squares * window - total * total
    first = m.tickets.dropna(subset=["product_id", "root_cause"]).agg(F.min("created_date")).scalar()
    found = daily.withColumns({"expected_tickets": total.cast("double") / window, "spike": (above > 0) & (above * above > spread * (factor * factor))})
    return found.where(F.col("spike") & (F.col("tickets") >= min_tickets) & (F.col("created_date") >= F.date_add(first, window))).select(
        "product_id", "root_cause", F.col("created_date").alias("day"), "tickets", "expected_tickets", "affected_customers",
    ).orderBy("product_id", "root_cause", "day")


def linked_root_causes(m: SupportTables, min_weeks: int = 20) -> DataFrame:
    """Pairs of causes that hit the same customer in the same week more often than chance would have it.

    Tickets shrink to one row per customer and cause with the weeks it hit, and a customer's
    causes are paired from these rows.  A pair needs ``min_weeks`` common weeks, so causes that
    are rarer by themselves are dropped before any pairs are made.
    """
    week = F.date_trunc("week", "created_date").cast("date")
    hits = stored_once(_caused(m, "customer_id").groupBy("customer_id", "root_cause").agg(F.collect_set(week).alias("weeks")))
    span = hits.agg((F.datediff(F.max(F.array_max("weeks")), F.min(F.array_min("weeks"))) / 7 + 1).alias("weeks")).scalar()
    n = F.size("weeks").cast("long")
    # Stored, so that Spark knows its size and leaves the hits where they are if few causes are common.
    common = stored_once(hits.groupBy("root_cause").agg(F.sum(n).alias("n")).where(F.col("n") >= min_weeks).select("root_cause"))
    hits = hits.join(common, "root_cause", "left_semi").select("customer_id", "root_cause", "weeks", n.alias("n"))
    a, b = hits.alias("a"), hits.alias("b")
    pairs = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.root_cause") < F.col("b.root_cause"))).select(
        F.col("a.root_cause").alias("cause_a"), F.col("b.root_cause").alias("cause_b"),
        F.size(F.array_intersect("a.weeks", "b.weeks")).alias("together"), (F.col("a.n") * F.col("b.n")).alias("n"))
    found = pairs.groupBy("cause_a", "cause_b").agg(
        F.sum("together").alias("weeks_together"), count_when(F.col("together") > 0).alias("customers"),
        (F.sum("n") / span).alias("expected_weeks")).where(F.col("weeks_together") >= min_weeks)
    return found.withColumn("lift", F.col("weeks_together") / F.col("expected_weeks")).orderBy("cause_a", "cause_b")
