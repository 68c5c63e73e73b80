"""Datasets behind the four dashboard pages.

The executive cards are one row.  Every other page is one long table
``(visual, category, series, value)`` so a BI tool can draw all of a page's
charts from a single extract; a slicer (list of plans, teams or priorities) is
applied before aggregation, and ``None`` means no filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    PRIORITIES,
    breached_sla,
    exact_mean,
    exact_ratio,
    is_closed,
    met_sla,
    percentage,
    sum_when,
)
from ticketscope.operators.ranking import asc_nulls_first
from ticketscope.operators.rollup import (
    category_sums,
    each_ticket_once,
    ratings_per_ticket,
    resum,
    with_feedback_fanout,
)
from ticketscope.plans.segments import ENGINEER_MEASURES, service_by_engineer
from ticketscope.sources.storage import computed_once
from ticketscope.sources.tables import SupportTables

LONG_COLUMNS = ["visual", "category", "series", "value"]


def dashboard_executive_cards(m: SupportTables) -> DataFrame:
    """The six headline figures of the executive page, in one row."""
    by_status = category_sums(m, ["status"], ["rows", "met_rows", "breach_rows", "hours_sum", "hours_n"])

    def of(status: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(status, F.col(name))), F.lit(0))

    closed = is_closed()
    tickets = by_status.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_tickets"),
        of(F.col("status") == "Open", "rows").alias("open_tickets"),
        percentage(of(closed, "met_rows"), of(closed, "rows")).alias("sla_compliance_pct"),
        exact_ratio(of(closed, "hours_sum"), of(closed, "hours_n"), 2).alias("avg_resolution_hours"),
        of(closed, "breach_rows").alias("sla_breaches"),
    )
    avg_csat = m.feedback.agg(exact_mean("rating", 2)).scalar()
    return tickets.select("total_tickets", "open_tickets", "sla_compliance_pct", "avg_resolution_hours",
                          avg_csat.alias("avg_csat"), "sla_breaches")


def _long(df: DataFrame, visual: str | dict[str, str], category: str | F.Column, series: Sequence[str]) -> DataFrame:
    """One report as long rows.  ``visual`` is a name, or a map from series to visual when one
    report feeds several charts, so the report is computed and unpivoted once."""
    cat = F.col(category) if isinstance(category, str) else category
    wide = df.select(cat.cast("string").alias("category"), *[F.col(s).cast("double").alias(s) for s in series])
    longer = wide.unpivot(["category"], list(series), "series", "value")
    if isinstance(visual, str):
        name = F.lit(visual)
    else:
        name = F.element_at(F.create_map(*[F.lit(x) for kv in visual.items() for x in kv]), F.col("series"))
    return longer.select(name.alias("visual"), "category", "series", "value")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_executive_charts(m: SupportTables) -> DataFrame:
    """Tickets by status, by priority and by creation month, as one long table from one scan."""
    keys = ["status", "priority", "month"]
    t = category_sums(m, keys, ["rows"])
    counted = t.groupingSets([[k] for k in keys], *keys).agg(
        *[F.grouping(k).alias(f"not_{k}") for k in keys], F.sum("rows").cast("double").alias("value"))

    def of_present_key(value) -> F.Column:
        return F.coalesce(*[F.when(F.col(f"not_{k}") == 0, value(k)) for k in keys])

    return counted.select(of_present_key(lambda k: F.lit(f"tickets_by_{k}")).alias("visual"),
                          of_present_key(lambda k: F.col(k).cast("string")).alias("category"),
                          F.lit("tickets").alias("series"), "value")


def _customer_page_sums(m: SupportTables) -> DataFrame:
    """Per customer, every sum the customer page needs, from one scan of tickets and feedback.

    ``t_`` sums count ticket rows once (top customers), ``w_`` sums weight each
    row by its feedback fan-out (industry figures) and ``c_`` sums do the same
    for Closed rows only (plan figures).
    """
    fan = with_feedback_fanout(m.tickets, m.feedback)
    w, hours, closed = F.col("w"), F.col("resolution_hours"), is_closed()
    has_hours = hours.isNotNull()
    zero = F.lit(0)
    return fan.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("t_rows"),
        F.sum(F.when(F.col("status") == "Open", 1).otherwise(zero)).alias("t_open"),
        F.sum(hours).alias("t_hours_sum"),
        F.count(hours).alias("t_hours_n"),
        F.sum(w).alias("w_rows"),
        F.sum(hours * w).alias("w_hours_sum"),
        F.sum(F.when(has_hours, w).otherwise(zero)).alias("w_hours_n"),
        F.sum("fb_rating_sum").alias("w_rating_sum"),
        F.sum("fb_rating_n").alias("w_rating_n"),
        F.sum(F.when(closed, w).otherwise(zero)).alias("c_rows"),
        F.sum(F.when(closed, hours * w)).alias("c_hours_sum"),
        F.sum(F.when(closed & has_hours, w).otherwise(zero)).alias("c_hours_n"),
        F.sum(F.when(closed & met_sla(), w).otherwise(zero)).alias("c_met"),
        F.sum(F.when(closed, F.col("fb_rating_sum"))).alias("c_rating_sum"),
        F.sum(F.when(closed, F.col("fb_rating_n"))).alias("c_rating_n"),
    )


def dashboard_customers(m: SupportTables, plans: Sequence[str] | None = None) -> DataFrame:
    """Customer page: top ten customers, industry breakdown, compliance by plan and CSAT by industry.

    All four visuals come from one per-customer aggregate, which is computed once
    and kept for them.
    """
    customers = m.customers if plans is None else m.customers.where(F.col("subscription_plan").isin(*plans))
    dims = customers.select("customer_id", "customer_name", "industry", "subscription_plan")
    per_customer = computed_once(_customer_page_sums(m).join(dims, "customer_id", "inner"))
    keys = ["customer_name", "industry", "subscription_plan"]
    top = per_customer.groupBy(*keys).agg(
        F.sum("t_rows").alias("total_tickets"), F.sum("t_open").alias("open_tickets"),
        exact_ratio(F.sum("t_hours_sum"), F.sum("t_hours_n"), 1).alias("avg_resolution_hrs"),
    ).orderBy(F.col("total_tickets").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(10)
    industry = per_customer.groupBy("industry").agg(
        F.sum("w_rows").alias("total_tickets"),
        exact_ratio(F.sum("w_hours_sum"), F.sum("w_hours_n"), 1).alias("avg_resolution_hrs"),
        exact_ratio(F.sum("w_rating_sum"), F.sum("w_rating_n"), 2).alias("avg_csat"),
    )
    plan = per_customer.where(F.col("c_rows") > 0).groupBy("subscription_plan").agg(
        F.sum("c_rows").alias("total_tickets"),
        percentage(F.sum("c_met"), F.sum("c_rows")).alias("sla_compliance_pct"),
    )
    industry_visuals = {"total_tickets": "industry_breakdown", "avg_resolution_hrs": "industry_breakdown",
                        "avg_csat": "csat_by_industry"}
    return _union([
        _long(top, "top_customers", "customer_name", ["total_tickets", "open_tickets", "avg_resolution_hrs"]),
        _long(industry, industry_visuals, "industry", ["total_tickets", "avg_resolution_hrs", "avg_csat"]),
        _long(plan, "sla_compliance_by_plan", "subscription_plan", ["sla_compliance_pct", "total_tickets"]),
    ])


def dashboard_engineers(m: SupportTables, teams: Sequence[str] | None = None) -> DataFrame:
    """Engineer page: top fifteen engineers, team comparison, hours by team and CSAT by team.

    Both the engineer and the team visuals come from one per-engineer aggregate of
    Closed tickets with feedback fan-out.
    """
    engineers = m.engineers if teams is None else m.engineers.where(F.col("team").isin(*teams))
    per_engineer = computed_once(m.shared(service_by_engineer).join(
        engineers.select("engineer_id", "engineer_name", "team"), "engineer_id", "inner"))

    def measures(keys: list[str], count_name: str) -> DataFrame:
        g = resum(per_engineer, keys, ENGINEER_MEASURES)
        return g.select(*keys, F.col("rows").alias(count_name),
                        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
                        percentage("met_rows", "rows").alias("sla_compliance_pct"),
                        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"))

    top = measures(["engineer_name", "team"], "tickets_resolved").orderBy(
        F.col("tickets_resolved").desc(), F.col("engineer_name").asc_nulls_first(),
        F.col("team").asc_nulls_first()).limit(15)
    teams_df = measures(["team"], "total_tickets")
    team_visuals = {"total_tickets": "team_comparison", "sla_compliance_pct": "team_comparison",
                    "avg_resolution_hrs": "resolution_hours_by_team", "avg_csat": "csat_by_team"}
    return _union([
        _long(top, "top_engineers", "engineer_name",
              ["tickets_resolved", "avg_resolution_hrs", "sla_compliance_pct", "avg_csat"]),
        _long(teams_df, team_visuals, "team", ["total_tickets", "sla_compliance_pct", "avg_resolution_hrs", "avg_csat"]),
    ])


SLICERS = {"subscription_plan": "all_plans", "team": "all_teams", "priority": "all_priorities"}


def dashboard_slicer_cube(m: SupportTables) -> DataFrame:
    """Headline figures for every setting of the plan, team and priority slicers, ``all`` included.

    Tickets are scanned once.  All figures are quotients of sums, so tickets shrink to sums
    per customer, engineer and priority, then per team, then per plan, and only those few rows
    are cubed.  The ``all_*`` flags tell a slicer set to all from one set to the value null.
    """
    closed, hours = is_closed(), F.col("resolution_hours")
    tickets = each_ticket_once(m.tickets, "customer_id", "engineer_id", "priority", "status", "sla_hours", "resolution_hours")
    sums = {
        "total_tickets": F.lit(1),
        "open_tickets": F.when(F.col("status") == "Open", 1),
        "closed": F.when(closed, 1),
        "met": F.when(closed & met_sla(), 1),
        "sla_breaches": F.when(closed & breached_sla(), 1),
        "hours_sum": F.when(closed, hours),
        "hours_n": F.when(closed & hours.isNotNull(), 1),
        "rating_sum": F.col("fb_rating_sum"),
        "rating_n": F.col("fb_rating_n"),
    }

    def summed(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums])

    rated = tickets.join(ratings_per_ticket(m.feedback), "ticket_id", "left")
    parts = rated.select("customer_id", "engineer_id", "priority", *[F.coalesce(c, F.lit(0)).alias(s) for s, c in sums.items()])
    parts = summed(parts, ["customer_id", "engineer_id", "priority"])
    parts = summed(parts.join(m.engineers.select("engineer_id", "team"), "engineer_id", "left"), ["customer_id", "team", "priority"])
    parts = summed(parts.join(m.customers.select("customer_id", "subscription_plan"), "customer_id", "left"), list(SLICERS))
    cube = parts.cube(*SLICERS).agg(*[(F.grouping(k) == 1).alias(flag) for k, flag in SLICERS.items()], *[F.sum(s).alias(s) for s in sums])
    return cube.select(
        *SLICERS, *SLICERS.values(), "total_tickets", "open_tickets", "sla_breaches",
        percentage("met", "closed").alias("sla_compliance_pct"),
        exact_ratio("hours_sum", "hours_n", 2).alias("avg_resolution_hours"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
    ).orderBy(*SLICERS.values(), *asc_nulls_first(*SLICERS))


def dashboard_incidents(m: SupportTables, priorities: Sequence[str] | None = None) -> DataFrame:
    """Incident page: cause frequency, causes by priority, monthly trend by priority, breaches by cause."""
    by_status = category_sums(m, ["root_cause", "priority", "month", "status"], ["rows", "closed_rows", "breach_rows"])
    if priorities is not None:
        by_status = by_status.where(F.col("priority").isin(*priorities))
    # One scan gives these few sums, and all four visuals come from them.
    sums = computed_once(by_status.groupBy("root_cause", "priority", "month").agg(
        F.sum("rows").alias("n"), F.sum("closed_rows").alias("closed"),
        sum_when(is_closed(), F.col("breach_rows")).alias("breached")))
    of_priority = [F.coalesce(F.sum(F.when(F.col("priority") == p, F.col("n"))), F.lit(0)).alias(p.lower()) for p in PRIORITIES]
    causes = sums.groupBy("root_cause").agg(
        F.sum("n").alias("total"), *of_priority, F.sum("closed").alias("closed"), F.sum("breached").alias("sla_breaches"))
    frequency = causes.select("root_cause", F.col("total").alias("total_incidents"),
                              percentage(F.col("total"), F.sum("total").over(Window.partitionBy())).alias("pct_of_total"))
    breaches = causes.where("closed > 0").withColumn("breach_rate_pct", percentage("sla_breaches", "closed"))
    trend = sums.groupBy("month", "priority").agg(F.sum("n").cast("double").alias("value")).select(
        F.lit("monthly_trend_by_priority").alias("visual"), F.col("month").alias("category"),
        F.col("priority").alias("series"), "value")
    return _union([
        _long(frequency, "root_cause_frequency", "root_cause", ["total_incidents", "pct_of_total"]),
        _long(causes, "root_cause_by_priority", "root_cause", [*map(str.lower, PRIORITIES), "total"]),
        trend,
        _long(breaches, "sla_breaches_by_cause", "root_cause", ["sla_breaches", "breach_rate_pct"]),
    ])
