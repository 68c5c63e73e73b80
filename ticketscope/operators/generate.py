"""Distributed generation of the support tables with fixed distributions.

Every value is a function of (seed, column, row id) through a hash, so a table
comes out identical under any partitioning and a lost task regenerates exactly
its own rows.  Rows start from ``spark.range``, which the executors produce
themselves; the driver only ever sees the requested sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.functions.measures import PRIORITIES, SLA_HOURS, add_whole_days_of_hours
from ticketscope.operators.numbering import number_rows
from ticketscope.operators.sampling import integer_draw, sample_exact, uniform_draw

# Category values of the generated tables, as the support system spells them.
INDUSTRIES = ["Aviation", "Construction", "Energy", "Farming", "Hospitality", "Media", "Pharmacy", "Shipping"]
COUNTRIES = ["Brazil", "Chile", "Denmark", "Ireland", "Japan", "Kenya", "Norway", "Poland"]
PLANS = ["Starter", "Standard", "Business", "Enterprise"]
TEAMS = ["Service Desk", "Escalations", "Platform Ops", "Security", "Data Services"]
PRODUCT_NAMES = [
    "Amber Ledger", "Birch Calendar", "Copper Mailroom", "Delta Forms", "Ember Chat", "Fjord Maps", "Granite Vault",
    "Harbor Invoices", "Indigo Surveys", "Juniper Wiki", "Kestrel Search", "Lantern Alerts", "Meadow Payroll",
    "Nimbus Notes", "Orchard Stock", "Pebble Tasks", "Quartz Boards", "River Sync", "Summit Plans", "Tundra Archive",
]
ROOT_CAUSES = [
    "Disk Full", "Expired Licence", "Faulty Update", "Firewall Rule", "Hardware Fault", "Lost Password",
    "Missing Training", "Queue Backlog", "Slow Query", "Supplier Outage", "Typing Mistake", "Wrong Time Zone",
]
# Status shares: Open 15%, In Progress 20%, Closed 65%.
STATUS_SHARES = [("Open", 15), ("In Progress", 20), ("Closed", 65)]
# Share of Closed tickets resolved within their SLA.
WITHIN_SLA_SHARE = 0.70
# Rating weights for 1 to 5 stars.
RATING_WEIGHTS = [5, 8, 12, 35, 40]
# Feedback comments: positive ones go with ratings of 4 or 5, negative ones with the rest.
POSITIVE_COMMENTS = [
    "Back at work within the hour, thank you.",
    "The explanation was clear and friendly.",
    "Solved on the first call.",
    "They even spotted a second problem.",
    "Just what we needed.",
]
NEGATIVE_COMMENTS = [
    "Nobody called back for days.",
    "I explained the same thing to three people.",
    "The workaround makes our work slower.",
    "Closed before I could test it.",
    "It broke again the next morning.",
]
FIRST_DAY = dt.date(2022, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)

# Our own building blocks for invented company and person names.
_NAME_STEMS = ["Nor", "Vel", "Tam", "Cor", "Bri", "Hal", "Kes", "Mor", "Ost", "Pra", "Quin", "Ros", "Sel", "Tor",
               "Ulm", "Var", "Wen", "Yar", "Zel", "Ark"]
_NAME_ENDINGS = ["dex", "ora", "wick", "stone", "field", "mark", "vale", "tech", "gate", "line"]
_COMPANY_FORMS = ["Inc.", "Ltd", "GmbH", "LLC", "Group", "Systems", "Labs", "Partners"]
_GIVEN_NAMES = ["Ada", "Bram", "Cleo", "Dov", "Esme", "Finn", "Gia", "Hugo", "Iris", "Jonas", "Kira", "Lev",
                "Mira", "Nils", "Olga", "Pim", "Rhea", "Sami", "Tova", "Uri"]
_FAMILY_NAMES = ["Abbott", "Brandt", "Castillo", "Dahl", "Eriksen", "Fontaine", "Gupta", "Hale", "Ito", "Jovanovic",
                 "Kaur", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quist", "Reyes", "Sato", "Tanaka"]


def pick(values: list[str], draw: Column) -> Column:
    """``values[draw mod len(values)]`` as a column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def weighted_choice(values: list, weights: list[int], u: Column) -> Column:
    """Categorical draw: ``u`` in [0, 1) falls into one of the cumulative weight intervals."""
    total = float(sum(weights))
    out = F.lit(values[-1])
    cum = 0.0
    bounds = []
    for v, w in zip(values, weights):
        cum += w
        bounds.append((v, cum / total))
    for v, b in reversed(bounds[:-1]):
        out = F.when(u < F.lit(b), F.lit(v)).otherwise(out)
    return out


def _draw(seed: int, column: str) -> Column:
    return integer_draw(seed, column, "id")


def generate_customers(spark: SparkSession, rows: int = 500, seed: int = 42) -> DataFrame:
    """Customers 1..rows: invented company names (they may repeat) and uniform industry, country and plan."""
    base = spark.range(1, rows + 1)
    name = F.concat_ws(" ", F.concat(pick(_NAME_STEMS, _draw(seed, "name_stem")),
                                     pick(_NAME_ENDINGS, _draw(seed, "name_end"))),
                       pick(_COMPANY_FORMS, _draw(seed, "name_form")))
    return base.select(
        F.col("id").alias("customer_id"),
        name.alias("customer_name"),
        pick(INDUSTRIES, _draw(seed, "industry")).alias("industry"),
        pick(COUNTRIES, _draw(seed, "country")).alias("country"),
        pick(PLANS, _draw(seed, "plan")).alias("subscription_plan"),
    )


def generate_products(spark: SparkSession, rows: int = 20, seed: int = 42) -> DataFrame:
    """Products 1..rows with distinct names (the fixed list, numbered beyond its end) and versions v1.0..v5.9."""
    base = spark.range(1, rows + 1)
    idx = F.col("id") - 1
    listed = F.element_at(F.array(*[F.lit(n) for n in PRODUCT_NAMES]),
                          (F.pmod(idx, F.lit(len(PRODUCT_NAMES))) + 1).cast("int"))
    lap = F.floor(idx / len(PRODUCT_NAMES))
    name = F.when(lap == 0, listed).otherwise(F.concat_ws(" ", listed, (lap + 1).cast("string")))
    version = F.format_string("v%d.%d", F.pmod(_draw(seed, "major"), F.lit(5)) + 1, F.pmod(_draw(seed, "minor"), F.lit(10)))
    return base.select(F.col("id").alias("product_id"), name.alias("product_name"), version.alias("release_version"))


def generate_engineers(spark: SparkSession, rows: int = 50, seed: int = 42) -> DataFrame:
    """Engineers 1..rows: invented person names and a uniform team."""
    base = spark.range(1, rows + 1)
    name = F.concat_ws(" ", pick(_GIVEN_NAMES, _draw(seed, "given")), pick(_FAMILY_NAMES, _draw(seed, "family")))
    return base.select(F.col("id").alias("engineer_id"), name.alias("engineer_name"),
                       pick(TEAMS, _draw(seed, "team")).alias("team"))


def _indexed_keys(df: DataFrame, key: str, alias: str) -> tuple[DataFrame, int]:
    """Distinct keys numbered 1..n in key order, and n."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    numbered = number_rows(keys, [F.col(key).asc()], out=f"_{alias}_ix")
    return numbered.select(F.col(key).alias(alias), f"_{alias}_ix"), keys.count()


def generate_tickets(spark: SparkSession, customers: DataFrame, products: DataFrame, engineers: DataFrame,
                     rows: int = 100_000, seed: int = 42) -> DataFrame:
    """Tickets 1..rows with uniform keys over the given tables and the reference distributions."""
    cust, n_c = _indexed_keys(customers, "customer_id", "customer_id")
    prod, n_p = _indexed_keys(products, "product_id", "product_id")
    eng, n_e = _indexed_keys(engineers, "engineer_id", "engineer_id")
    if min(n_c, n_p, n_e) == 0:
        raise ValueError("customers, products and engineers must each hold at least one key")
    days = (LAST_DAY - FIRST_DAY).days + 1
    base = spark.range(1, rows + 1).select(
        F.col("id"),
        (F.pmod(_draw(seed, "customer"), F.lit(n_c)) + 1).alias("_customer_id_ix"),
        (F.pmod(_draw(seed, "product"), F.lit(n_p)) + 1).alias("_product_id_ix"),
        (F.pmod(_draw(seed, "engineer"), F.lit(n_e)) + 1).alias("_engineer_id_ix"),
        pick(PRIORITIES, _draw(seed, "priority")).alias("priority"),
        F.date_add(F.lit(FIRST_DAY), F.pmod(_draw(seed, "created"), F.lit(days)).cast("int")).alias("created_date"),
        weighted_choice([s for s, _ in STATUS_SHARES], [w for _, w in STATUS_SHARES],
                        uniform_draw(seed, "status", "id")).alias("status"),
        pick(ROOT_CAUSES, _draw(seed, "cause")).alias("root_cause"),
        uniform_draw(seed, "within_sla", "id").alias("_u_sla"),
        _draw(seed, "hours").alias("_h"),
    )
    sla = F.element_at(F.create_map(*[x for p in PRIORITIES for x in (F.lit(p), F.lit(SLA_HOURS[p]))]),
                       F.col("priority"))
    t = base.withColumn("sla_hours", sla.cast("int"))
    within = F.lit(1) + F.pmod(F.col("_h"), F.col("sla_hours"))
    beyond = F.col("sla_hours") + F.lit(1) + F.pmod(F.col("_h"), F.lit(2) * F.col("sla_hours"))
    hours = F.when(F.col("status") == "Closed",
                   F.when(F.col("_u_sla") < F.lit(WITHIN_SLA_SHARE), within).otherwise(beyond))
    t = t.withColumn("resolution_hours", hours.cast("int"))
    t = t.withColumn("resolved_date", add_whole_days_of_hours("created_date", "resolution_hours"))
    t = t.join(cust, "_customer_id_ix").join(prod, "_product_id_ix").join(eng, "_engineer_id_ix")
    return t.select(
        F.col("id").alias("ticket_id"), "customer_id", "product_id", "engineer_id", "priority", "status",
        "created_date", "resolved_date", "sla_hours", "resolution_hours", "root_cause",
    )


def generate_feedback(tickets: DataFrame, rows: int = 25_000, seed: int = 42) -> DataFrame:
    """One feedback row for each of ``rows`` distinct Closed tickets drawn uniformly; weighted ratings."""
    chosen = sample_exact(tickets.where(F.col("status") == "Closed"), "ticket_id", rows, seed, out="feedback_id")
    rating = weighted_choice([1, 2, 3, 4, 5], RATING_WEIGHTS, uniform_draw(seed, "rating", "feedback_id"))
    fb = chosen.withColumn("rating", rating.cast("int"))
    comment = F.when(F.col("rating") >= 4, pick(POSITIVE_COMMENTS, integer_draw(seed, "comment", "feedback_id"))) \
        .otherwise(pick(NEGATIVE_COMMENTS, integer_draw(seed, "comment", "feedback_id")))
    return fb.select("feedback_id", "ticket_id", "rating", comment.alias("comments"))
