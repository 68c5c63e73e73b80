"""Root-cause reports: frequency, priority mix, breach rate, trend, product mix,
recurrence, rating impact and the executive summary.

Causes are grouped as stored (case and trailing spaces count, NULL is a group);
``operators.quality.clean_ticket_categories`` standardises spellings for
callers who want merged groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    PRIORITIES,
    count_when,
    exact_ratio,
    is_closed,
    month_of,
    percentage,
    sum_when,
)
from ticketscope.operators.ranking import asc_nulls_first, top_k
from ticketscope.operators.rollup import category_sums, each_ticket_once, partial_sums, rated_tickets, resum
from ticketscope.sources.tables import SupportTables


def root_cause_frequency(m: SupportTables) -> DataFrame:
    """Incidents per cause, share of all tickets, mean hours and critical count; commonest first."""
    return cause_frequency_rows(m).orderBy(F.col("total_incidents").desc(), *asc_nulls_first("root_cause"))


def cause_frequency_rows(m: SupportTables) -> DataFrame:
    """``root_cause_frequency`` without its ordering, for pages that combine several reports."""
    g = category_sums(m, ["root_cause"], ["rows", "hours_sum", "hours_n", "critical_rows"]).select(
        "root_cause",
        F.col("rows").alias("total_incidents"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        F.col("critical_rows").alias("critical_count"),
    )
    everything = F.sum("total_incidents").over(Window.partitionBy())
    return g.select(
        "root_cause", "total_incidents",
        percentage(F.col("total_incidents"), everything).alias("pct_of_total"),
        "avg_resolution_hrs", "critical_count",
    )


def root_cause_by_priority(m: SupportTables) -> DataFrame:
    """Cross-tab of causes by the four priorities; ``total`` also holds other spellings."""
    return cause_priority_rows(m).orderBy(F.col("critical").desc(), *asc_nulls_first("root_cause"))


def cause_priority_rows(m: SupportTables) -> DataFrame:
    """``root_cause_by_priority`` without its ordering."""
    counted = category_sums(m, ["root_cause", "priority"], ["rows"])
    cells = [sum_when(F.col("priority") == p, F.col("rows")).alias(p.lower()) for p in PRIORITIES]
    return counted.groupBy("root_cause").agg(*cells, F.sum("rows").alias("total"))


def root_cause_breach_rate(m: SupportTables) -> DataFrame:
    """Breach rate of Closed tickets per cause, highest first."""
    return cause_breach_rows(m).orderBy(F.col("breach_rate_pct").desc_nulls_last(), *asc_nulls_first("root_cause"))


def cause_breach_rows(m: SupportTables) -> DataFrame:
    """``root_cause_breach_rate`` without its ordering."""
    g = category_sums(m, ["root_cause"], ["rows", "breach_rows", "hours_sum", "hours_n"], closed=True)
    return g.select(
        "root_cause",
        F.col("rows").alias("total_tickets"),
        F.col("breach_rows").alias("sla_breaches"),
        percentage("breach_rows", "rows").alias("breach_rate_pct"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
    )


def root_cause_trend(m: SupportTables) -> DataFrame:
    """Incidents per creation month and cause; absent pairs are not filled."""
    return category_sums(m, ["month", "root_cause"], ["rows"]).withColumnRenamed("rows", "incident_count").orderBy(F.col("month").asc_nulls_first(), F.col("incident_count").desc(), *asc_nulls_first("root_cause"))


def root_cause_mom_growth(m: SupportTables) -> DataFrame:
    """Month-over-month change of incidents per cause, against the cause's previous month present."""
    g = m.tickets.groupBy("root_cause", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    w = Window.partitionBy("root_cause").orderBy(F.col("month").asc_nulls_first())
    g = g.withColumn("prev_count", F.lag("incident_count").over(w))
    growth = percentage(F.col("incident_count") - F.col("prev_count"), F.col("prev_count"))
    return g.withColumn("growth_pct", growth).orderBy(*asc_nulls_first("root_cause", "month"))


def product_root_cause_matrix(m: SupportTables) -> DataFrame:
    """Incidents, hours and compliance per product name (versions merged) and cause."""
    names = ["rows", "hours_sum", "hours_n", "met_rows"]
    parts = partial_sums(m.tickets, ["product_id", "root_cause"], names)
    dims = m.products.select("product_id", "product_name")
    g = resum(parts.join(dims, "product_id", "inner"), ["product_name", "root_cause"], names)
    return g.select(
        "product_name", "root_cause",
        F.col("rows").alias("incident_count"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        percentage("met_rows", "rows").alias("sla_compliance_pct"),
    ).orderBy(F.col("product_name").asc_nulls_first(), F.col("incident_count").desc(),
              *asc_nulls_first("root_cause"))


def recurring_incidents(m: SupportTables, min_count: int = 5, limit: int | None = 20) -> DataFrame:
    """Customer names hit by the same cause at least ``min_count`` times, over all history."""
    names = ["rows", "first_date", "last_date"]
    parts = partial_sums(m.tickets, ["customer_id", "root_cause"], names)
    dims = m.customers.select("customer_id", "customer_name")
    g = resum(parts.join(dims, "customer_id", "inner"), ["customer_name", "root_cause"], names)
    out = g.where(F.col("rows") >= min_count).select(
        "customer_name", "root_cause",
        F.col("rows").alias("recurrence_count"),
        F.col("first_date").alias("first_occurrence"),
        F.col("last_date").alias("latest_occurrence"),
        F.datediff("last_date", "first_date").cast("bigint").alias("days_span"),
    )
    return top_k(out, [F.col("recurrence_count").desc(), *asc_nulls_first("customer_name", "root_cause")], limit)


def _rating_by_cause(m: SupportTables) -> DataFrame:
    rated = rated_tickets(m.tickets.select("ticket_id", "root_cause"), m.feedback)
    return partial_sums(rated, ["root_cause"], ["fb_rows", "rating_sum", "rating_n", "low_ratings"])


def fix_failure_rate(m: SupportTables, days: int = 30) -> DataFrame:
    """How often the same problem comes back at a customer within ``days`` days after it was fixed.

    A problem is a customer, product and root cause.  Its tickets and fixes shrink to one row a
    day before the next ticket is looked up, so a customer with very many tickets costs no more
    than the calendar has days.
    """
    problem = ["customer_id", "product_id", "root_cause"]
    known = m.tickets.dropna(subset=problem)
    tickets = each_ticket_once(known, *problem, "status", "created_date", "resolved_date")
    opened = F.struct(F.unix_date("created_date").alias("day"), F.lit(0).alias("fixes"), F.lit(None).cast("int").alias("own"))
    # A ticket dated after its own fix is no failure of it, so such fixes carry its day along.
    own = F.when(F.col("created_date") > F.col("resolved_date"), F.unix_date("created_date"))
    fixed = F.struct(F.unix_date("resolved_date").alias("day"), F.lit(1).alias("fixes"), own.alias("own"))
    events = tickets.select(*problem, F.explode(F.array(opened, F.when(is_closed(), fixed))).alias("e")).select(*problem, "e.*")
    daily = events.where("day is not null").groupBy(*problem, "day", "own").agg(
        F.sum("fixes").alias("fixes"), F.sum(1 - F.col("fixes")).alias("tickets"))
    after = Window.partitionBy(*problem).orderBy("day").rangeBetween(1, days)
    new = F.when(F.col("tickets") > 0, F.struct("day", "tickets"))
    daily = daily.withColumns({"next": F.first(new, ignorenulls=True).over(after), "second": F.nth_value(new, 2, ignoreNulls=True).over(after)})
    itself = F.col("next.day").eqNullSafe(F.col("own")) & (F.col("next.tickets") == 1)
    wait = F.when(itself, F.col("second.day")).otherwise(F.col("next.day")) - F.col("day")
    per_customer = daily.where("fixes > 0").withColumn("wait", wait).groupBy(*problem).agg(
        F.sum("fixes").alias("fixes"),
        F.sum(F.when(F.col("wait").isNotNull(), F.col("fixes")).otherwise(0)).alias("failed"),
        F.sum(F.col("fixes") * F.col("wait")).alias("waited"))
    found = per_customer.groupBy("product_id", "root_cause").agg(
        F.sum("fixes").alias("fixes"), F.sum("failed").alias("failed_fixes"), F.sum("waited").alias("waited"),
        count_when(F.col("failed") > 0).alias("affected_customers"))
    return found.select(
        "product_id", "root_cause", "fixes", "failed_fixes",
        percentage("failed_fixes", "fixes").alias("failure_rate_pct"),
        exact_ratio("waited", "failed_fixes", 1).alias("avg_days_to_return"),
        "affected_customers",
    ).orderBy("product_id", "root_cause")


def root_cause_csat(m: SupportTables) -> DataFrame:
    """Mean rating and dissatisfaction of rated tickets per cause, worst first."""
    g = m.shared(_rating_by_cause)
    return g.select(
        "root_cause",
        F.col("fb_rows").alias("feedback_count"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
        F.col("low_ratings").alias("dissatisfied_count"),
        percentage("low_ratings", "fb_rows").alias("dissatisfaction_rate_pct"),
    ).orderBy(F.col("avg_csat").asc_nulls_first(), *asc_nulls_first("root_cause"))


def executive_incident_summary(m: SupportTables) -> DataFrame:
    """Closed-ticket breach figures and rating per cause, with an action flag on rounded values."""
    names = ["rows", "critical_rows", "hours_sum", "hours_n", "breach_rows"]
    closed = category_sums(m, ["root_cause"], names, closed=True).select(
        "root_cause",
        F.col("rows").alias("total_incidents"),
        F.col("critical_rows").alias("critical_count"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        F.col("breach_rows").alias("sla_breaches"),
    ).withColumn("breach_rate_pct", percentage("sla_breaches", "total_incidents", 1))
    csat = m.shared(_rating_by_cause).select(
        "root_cause", exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"))
    joined = closed.join(csat, "root_cause", "inner")
    crit, rating = F.col("critical_count"), F.col("avg_csat")
    action = (
        F.when((crit > 500) & (rating < 3.5), "IMMEDIATE ACTION")
        .when((crit > 300) | (rating < 3.8), "MONITOR CLOSELY")
        .otherwise("STABLE")
    )
    return joined.select(
        "root_cause", "total_incidents", "critical_count", "avg_resolution_hrs", "sla_breaches",
        "breach_rate_pct", "avg_csat", action.alias("action_required"),
    ).orderBy(F.col("critical_count").desc(), *asc_nulls_first("root_cause"))
