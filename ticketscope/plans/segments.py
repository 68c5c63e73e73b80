"""Customer, product, engineer and team reports.

Groups are dimension *attributes* (customer name, industry, team ...), so ids
that share them merge, exactly as a SQL ``GROUP BY name`` would.  The plans
aggregate tickets per dimension key first (see ``operators.rollup``) and only
then join the dimension, so the big fact table is shuffled as partial sums,
never row by row, and a very large account is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    breached_sla,
    equals_ignoring_case_and_accents,
    exact_ratio,
    is_closed,
    percentage,
)
from ticketscope.operators.ranking import asc_nulls_first, top_k
from ticketscope.operators.rollup import (
    feedback_per_ticket,
    partial_sums,
    rated_tickets,
    resum,
    with_feedback_fanout,
)
from ticketscope.sources.tables import SupportTables

CUSTOMER_GROUP = ["customer_name", "industry", "subscription_plan"]
ENGINEER_GROUP = ["engineer_name", "team"]


def _by_customer_attrs(parts: DataFrame, customers: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    dims = customers.select("customer_id", *keys)
    return resum(parts.join(dims, "customer_id", "inner"), keys, names)


def _by_engineer_attrs(parts: DataFrame, engineers: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    dims = engineers.select("engineer_id", *keys)
    return resum(parts.join(dims, "engineer_id", "inner"), keys, names)


def top_customers(m: SupportTables, limit: int | None = 10) -> DataFrame:
    """Customer groups (name, industry, plan) raising the most tickets, any status."""
    names = ["rows", "open_rows", "hours_sum", "hours_n"]
    parts = partial_sums(m.tickets, ["customer_id"], names)
    g = _by_customer_attrs(parts, m.customers, CUSTOMER_GROUP, names)
    out = g.select(
        *CUSTOMER_GROUP,
        F.col("rows").alias("total_tickets"),
        F.col("open_rows").alias("open_tickets"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
    )
    return top_k(out, [F.col("total_tickets").desc(), *asc_nulls_first(*CUSTOMER_GROUP)], limit)


def problem_products(m: SupportTables) -> DataFrame:
    """Volume, critical count and compliance over all tickets per product name and version.

    Unresolved tickets stay in the denominator, so they count as misses.
    """
    names = ["rows", "critical_rows", "met_rows"]
    parts = partial_sums(m.tickets, ["product_id"], names)
    dims = m.products.select("product_id", "product_name", "release_version")
    g = resum(parts.join(dims, "product_id", "inner"), ["product_name", "release_version"], names)
    return g.select(
        "product_name", "release_version",
        F.col("rows").alias("total_issues"),
        F.col("critical_rows").alias("critical_issues"),
        percentage("met_rows", "rows").alias("sla_compliance_pct"),
    ).orderBy(F.col("total_issues").desc(), *asc_nulls_first("product_name", "release_version"))


_VOLUME_MEASURES = ["rows", "hours_sum", "hours_n", "rating_sum", "rating_n"]


def _volume_by_customer(m: SupportTables) -> DataFrame:
    fan = with_feedback_fanout(m.tickets, m.feedback)
    return partial_sums(fan, ["customer_id"], _VOLUME_MEASURES, weight="w")


def _volume_by_customer_attr(m: SupportTables, attr: str) -> DataFrame:
    g = _by_customer_attrs(m.shared(_volume_by_customer), m.customers, [attr], _VOLUME_MEASURES)
    return g.select(
        attr,
        F.col("rows").alias("total_tickets"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
    ).orderBy(F.col("total_tickets").desc(), *asc_nulls_first(attr))


def volume_by_industry(m: SupportTables) -> DataFrame:
    """Tickets, hours and rating per customer industry; each feedback row of a ticket counts."""
    return _volume_by_customer_attr(m, "industry")


def volume_by_country(m: SupportTables) -> DataFrame:
    """Tickets, hours and rating per customer country; each feedback row of a ticket counts."""
    return _volume_by_customer_attr(m, "country")


def service_by_plan(m: SupportTables) -> DataFrame:
    """Closed-ticket service level per subscription plan, quickest plans first."""
    names = ["rows", "hours_sum", "hours_n", "met_rows", "rating_sum", "rating_n"]
    fan = with_feedback_fanout(m.tickets.where(is_closed()), m.feedback)
    parts = partial_sums(fan, ["customer_id"], names, weight="w")
    g = _by_customer_attrs(parts, m.customers, ["subscription_plan"], names)
    return g.select(
        "subscription_plan",
        F.col("rows").alias("total_tickets"),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        percentage("met_rows", "rows").alias("sla_compliance_pct"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
    ).orderBy(F.col("avg_resolution_hrs").asc_nulls_first(), *asc_nulls_first("subscription_plan"))


ENGINEER_MEASURES = ["rows", "hours_sum", "hours_n", "met_rows", "rating_sum", "rating_n"]


def service_by_engineer(m: SupportTables) -> DataFrame:
    """Sums over each engineer's Closed tickets; each feedback row of a ticket counts."""
    fan = with_feedback_fanout(m.tickets.where(is_closed()), m.feedback)
    return partial_sums(fan, ["engineer_id"], ENGINEER_MEASURES, weight="w")


def _engineer_service(m: SupportTables, engineers: DataFrame, keys: list[str]) -> DataFrame:
    return _by_engineer_attrs(m.shared(service_by_engineer), engineers, keys, ENGINEER_MEASURES)


def _engineer_columns(g: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return g.select(
        *keys,
        F.col("rows").alias(count_name),
        exact_ratio("hours_sum", "hours_n", 1).alias("avg_resolution_hrs"),
        percentage("met_rows", "rows").alias("sla_compliance_pct"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
    )


def engineer_performance(m: SupportTables, limit: int | None = 15) -> DataFrame:
    """Engineers (name, team) resolving the most Closed tickets, with hours, compliance and rating."""
    g = _engineer_columns(_engineer_service(m, m.engineers, ENGINEER_GROUP), ENGINEER_GROUP,
                          "tickets_resolved")
    return top_k(g, [F.col("tickets_resolved").desc(), *asc_nulls_first(*ENGINEER_GROUP)], limit)


def engineer_report(m: SupportTables, team: str) -> DataFrame:
    """``engineer_performance`` for one team (matched ignoring case and accents), unlimited."""
    chosen = m.engineers.where(equals_ignoring_case_and_accents("team", team))
    g = _engineer_columns(_engineer_service(m, chosen, ENGINEER_GROUP), ENGINEER_GROUP,
                          "tickets_resolved")
    return g.orderBy(F.col("tickets_resolved").desc(), *asc_nulls_first(*ENGINEER_GROUP))


def team_performance(m: SupportTables) -> DataFrame:
    """Closed-ticket volume, hours, compliance and rating per team; most compliant first."""
    g = _engineer_columns(_engineer_service(m, m.engineers, ["team"]), ["team"], "total_tickets")
    return g.orderBy(F.col("sla_compliance_pct").desc_nulls_last(), *asc_nulls_first("team"))


def engineer_breach_index(m: SupportTables) -> DataFrame:
    """Each engineer's SLA breaches against those to expect from the priorities and causes they handled.

    An index above 1 means more breaches than the engineer's mix of tickets explains.  Breach
    rates per priority and cause meet counts per engineer, priority and cause, not single tickets.
    """
    usable = m.tickets.where(is_closed() & F.col("engineer_id").isNotNull() & breached_sla().isNotNull())
    columns = ["ticket_id", "engineer_id", "priority", "root_cause", breached_sla().cast("int").alias("breach")]
    handled = usable.select(*columns).distinct().groupBy("engineer_id", "priority", "root_cause").agg(
        F.count(F.lit(1)).alias("n"), F.sum("breach").alias("breaches"))
    rates = handled.groupBy(F.struct("priority", "root_cause").alias("mix")).agg(
        (F.sum("breaches") / F.sum("n")).alias("rate"))
    found = handled.join(rates, F.struct("priority", "root_cause").eqNullSafe(F.col("mix"))).groupBy("engineer_id").agg(
        F.sum("n").alias("closed_tickets"), F.sum("breaches").alias("breaches"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_breaches"))
    return found.join(m.engineers.select("engineer_id", *ENGINEER_GROUP), "engineer_id", "left").select(
        "engineer_id", *ENGINEER_GROUP, "closed_tickets", "breaches", "expected_breaches",
        F.try_divide("breaches", "expected_breaches").alias("breach_index"),
    ).orderBy("engineer_id")


def at_risk_customers(m: SupportTables, below: float = 3.0, limit: int | None = 10) -> DataFrame:
    """Customer groups whose rounded mean rating is under ``below``; lowest first."""
    names = ["fb_rows", "rating_sum", "rating_n", "low_ratings"]
    rated = rated_tickets(m.tickets.select("ticket_id", "customer_id"), m.feedback)
    parts = partial_sums(rated, ["customer_id"], names)
    g = _by_customer_attrs(parts, m.customers, CUSTOMER_GROUP, names)
    out = g.select(
        *CUSTOMER_GROUP,
        F.col("fb_rows").alias("feedback_count"),
        exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
        F.col("low_ratings").alias("bad_ratings"),
    ).where(F.col("avg_csat") < F.lit(below))
    return top_k(out, [F.col("avg_csat").asc(), *asc_nulls_first(*CUSTOMER_GROUP)], limit)


def _account_health(m: SupportTables) -> DataFrame:
    # One scan of tickets: each ticket row carries its feedback totals, so ticket counts and
    # rating sums come out of the same per-customer partial aggregate.
    names = ["rows", "unresolved_rows", "met_rows", "fb_rows", "rating_sum", "rating_n"]
    tickets = m.tickets.select("ticket_id", "customer_id", "status", "sla_hours", "resolution_hours")
    stats = partial_sums(tickets.join(feedback_per_ticket(m.feedback), "ticket_id", "left"), ["customer_id"], names)
    dims = m.customers.select("customer_id", "customer_name", "subscription_plan")
    joined = stats.where(F.col("fb_rows") > 0).join(dims, "customer_id", "inner")
    csat = F.col("avg_csat")
    compliance = F.col("sla_compliance_pct")
    return (
        joined.select(
            "customer_id", "customer_name", "subscription_plan",
            F.col("rows").alias("total_tickets"),
            F.col("unresolved_rows").alias("open_tickets"),
            percentage("met_rows", "rows").alias("sla_compliance_pct"),
            exact_ratio("rating_sum", "rating_n", 2).alias("avg_csat"),
        )
        .withColumn(
            "account_health",
            F.when((csat >= 4) & (compliance >= 70), "Healthy")
            .when((csat >= 3) & (compliance >= 50), "At Risk")
            .otherwise("Critical Account"),
        )
    )


def customer_health(m: SupportTables, limit: int | None = 20) -> DataFrame:
    """Accounts classified Healthy, At Risk or Critical Account; worst rating first.

    Only accounts with feedback appear; the thresholds compare rounded values.
    """
    scored = _account_health(m)
    order = [F.col("avg_csat").asc_nulls_first(), F.col("customer_id").asc()]
    return top_k(scored, order, limit).drop("customer_id")


def score_all_accounts(m: SupportTables) -> DataFrame:
    """Account health for every customer with feedback, keyed by customer_id."""
    return _account_health(m).orderBy("customer_id")
