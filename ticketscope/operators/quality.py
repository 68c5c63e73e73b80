"""Integrity checks, quarantine splits, de-duplication and category cleaning.

Parquet tables do not enforce keys or CHECK constraints, so the rules the
support schema declares are enforced here as table-wide jobs.  Foreign-key
checks never shuffle the fact table on the foreign key (one customer can own a
tenth of all tickets): the child's distinct key values are found with a
map-side aggregate, anti-joined to the parent's keys, and only that (normally
tiny) set of orphan ids meets the fact rows again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.measures import PRIORITIES, STATUSES, count_when, is_closed
from ticketscope.operators.rollup import distinct_rows, join_dimension, join_spread
from ticketscope.sources.storage import checkpoint_root, computed_once
from ticketscope.sources.tables import KEYS, SupportTables

# Declared maximum lengths, in characters, of the schema's string columns.
STRING_LIMITS = {
    "customers": {"customer_name": 100, "industry": 50, "country": 50, "subscription_plan": 50},
    "products": {"product_name": 100, "release_version": 20},
    "support_engineers": {"engineer_name": 100, "team": 50},
    "tickets": {"priority": 20, "status": 20, "root_cause": 100},
}
# Columns declared NOT NULL besides the keys.
REQUIRED = {"customers": "customer_name", "products": "product_name", "support_engineers": "engineer_name"}
# Foreign keys: (child table, column) -> parent table (whose key has the same name).
FOREIGN_KEYS = [
    ("tickets", "customer_id", "customers"),
    ("tickets", "product_id", "products"),
    ("tickets", "engineer_id", "support_engineers"),
    ("customer_feedback", "ticket_id", "tickets"),
    ("ticket_updates", "ticket_id", "tickets"),
]
PRIMARY_KEY_TABLES = ["customers", "products", "support_engineers", "tickets", "customer_feedback"]
RATING_RANGE = (1, 5)


class ValidationError(ValueError):
    """Raised by a strict load when any rule is violated."""


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` absent from ``parent.parent_key``, with their row counts."""
    used = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_key).alias(column))
    return used.join(keys, column, "left_anti")


Rule = tuple[str, str, str, Column]  # (table, column, rule, violation count expression)


def _rule_rows(table: str, rules: list[Rule], source: DataFrame) -> DataFrame:
    """One aggregate pass over ``source`` turned into (table_name, column_name, rule, violations) rows."""
    agg = source.agg(*[m.cast("bigint").alias(f"v{i}") for i, (_, _, _, m) in enumerate(rules)])
    cells = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                      F.coalesce(F.col(f"v{i}"), F.lit(0)).alias("violations"))
             for i, (_, c, r, _) in enumerate(rules)]
    return agg.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def primary_key_rules() -> list[Rule]:
    """Each schema table's key is present and unique: NULL keys plus repeated non-NULL keys."""
    rules = []
    for table in PRIMARY_KEY_TABLES:
        key = F.col(KEYS[table])
        rules.append((table, KEYS[table], "primary_key",
                      count_when(key.isNull()) + F.count(key) - F.count_distinct(key)))
    return rules


def not_null_rules() -> list[Rule]:
    """The required name columns hold no NULL."""
    return [(t, c, "not_null", count_when(F.col(c).isNull())) for t, c in REQUIRED.items()]


def rating_range_rules() -> list[Rule]:
    """Non-NULL ratings lie in the allowed range."""
    lo, hi = RATING_RANGE
    return [("customer_feedback", "rating", "rating_range", count_when(~F.col("rating").between(lo, hi)))]


def string_length_rules() -> list[Rule]:
    """Strings fit their declared number of characters (values are not trimmed)."""
    return [(t, c, "string_length", count_when(F.char_length(c) > limit))
            for t, limits in STRING_LIMITS.items() for c, limit in limits.items()]


def run_rules(m: SupportTables, rules: list[Rule]) -> DataFrame:
    """Evaluate column rules with one aggregate pass per table."""
    frames = m.by_name()
    parts = []
    for table in frames:
        mine = [r for r in rules if r[0] == table]
        if mine:
            parts.append(_rule_rows(table, mine, frames[table]))
    return _union(parts)


def check_foreign_keys(m: SupportTables) -> DataFrame:
    """Rows whose non-NULL foreign key is missing from its parent table (NULL passes)."""
    frames = m.by_name()
    parts = []
    for child in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        parents = {column: parent for table, column, parent in FOREIGN_KEYS if table == child}
        # All keys of a table are counted as (column, value) rows in one scan.
        cells = [F.struct(F.lit(c).alias("key_name"), F.col(c).alias("value")) for c in parents]
        used = frames[child].select(F.inline(F.array(*cells))).where("value is not null").groupBy(
            "key_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        known = _union([frames[p].select(F.lit(c).alias("key_name"), F.col(KEYS[p]).alias("value")) for c, p in parents.items()])
        orphans = used.join(known, ["key_name", "value"], "left_anti")
        rules = [(child, c, "foreign_key", F.sum(F.when(F.col("key_name") == c, F.col("rows")))) for c in parents]
        parts.append(_rule_rows(child, rules, orphans))
    return _union(parts)


def check_primary_keys(m: SupportTables) -> DataFrame:
    return run_rules(m, primary_key_rules())


def check_not_null(m: SupportTables) -> DataFrame:
    return run_rules(m, not_null_rules())


def check_rating_range(m: SupportTables) -> DataFrame:
    return run_rules(m, rating_range_rules())


def check_string_lengths(m: SupportTables) -> DataFrame:
    return run_rules(m, string_length_rules())


def validate_support_tables(m: SupportTables) -> DataFrame:
    """Violations per (table, column, rule), zeros included: keys, required columns, foreign keys,
    rating range and string lengths, with one pass per table for the column rules."""
    rules = primary_key_rules() + not_null_rules() + rating_range_rules() + string_length_rules()
    return run_rules(m, rules).unionByName(check_foreign_keys(m))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_valid(report: DataFrame) -> None:
    """Raise ``ValidationError`` listing every rule with violations (strict loads call this before writing)."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in bad)
        raise ValidationError(f"support tables violate the schema: {detail}")


# Orphan id sets up to this many keys are broadcast to the fact rows; larger ones are joined by
# shuffle, with each id's rows spread over many tasks.
BROADCAST_KEY_LIMIT = 2_000_000


def _flag_orphans(df: DataFrame, raw: DataFrame, column: str, parent: DataFrame, row_key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's non-NULL ``column`` is missing from the parent's column of that name.

    The orphan ids are found among the distinct values of ``raw``, the table before repeats were
    removed (one partial count per id and task), materialised, and their number checked: a small set is broadcast so
    the fact rows are never shuffled on a possibly skewed foreign key.
    """
    orphans = orphan_keys(raw, column, parent, column).select(column, F.lit(True).alias(flag))
    orphans = orphans.checkpoint(eager=True)
    if orphans.count() <= BROADCAST_KEY_LIMIT:
        joined = df.join(F.broadcast(orphans), column, "left")
    else:
        joined = join_spread(df, orphans, column, row_key)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def quarantine_tickets(m: SupportTables) -> DataFrame:
    """Distinct ticket rows with ``reason``: the first failed rule, NULL when the row is valid."""
    checkpoint_root(m.tickets.sparkSession)
    t = distinct_rows(m.tickets, "ticket_id")
    t = _flag_orphans(t, m.tickets, "customer_id", m.customers, "ticket_id", "_orphan_customer")
    t = _flag_orphans(t, m.tickets, "product_id", m.products, "ticket_id", "_orphan_product")
    t = _flag_orphans(t, m.tickets, "engineer_id", m.engineers, "ticket_id", "_orphan_engineer")
    priority, status = F.col("priority"), F.col("status")
    reason = (
        F.when(priority.isNull() | ~priority.isin(*PRIORITIES), "bad_priority")
        .when(status.isNull() | ~status.isin(*STATUSES), "bad_status")
        .when(is_closed() & F.col("resolution_hours").isNull(), "missing_hours")
        .when(F.col("_orphan_customer"), "orphan_customer")
        .when(F.col("_orphan_product"), "orphan_product")
        .when(F.col("_orphan_engineer"), "orphan_engineer")
    )
    return t.withColumn("reason", reason).drop("_orphan_customer", "_orphan_product", "_orphan_engineer")


def quarantine_feedback(m: SupportTables) -> DataFrame:
    """Distinct feedback rows with ``reason``: unknown_ticket, rating_out_of_range or NULL (valid)."""
    checkpoint_root(m.feedback.sparkSession)
    fb = distinct_rows(m.feedback, "feedback_id")
    fb = _flag_orphans(fb, m.feedback, "ticket_id", m.tickets, "feedback_id", "_orphan_ticket")
    lo, hi = RATING_RANGE
    rating = F.col("rating")
    reason = (
        F.when(F.col("ticket_id").isNull() | F.col("_orphan_ticket"), "unknown_ticket")
        .when(rating.isNotNull() & ~rating.between(lo, hi), "rating_out_of_range")
    )
    return fb.withColumn("reason", reason).drop("_orphan_ticket")


def dedup_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in, distinct rows out and rows dropped per table (NULLs compare equal)."""
    parts = []
    for name, df in frames.items():
        # One shuffle: group identical rows, then count groups and their sizes.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
                                F.count(F.lit(1)).alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def stripped(c: Column) -> Column:
    """``c`` without leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def canonical(c: Column, spellings: list[str]) -> Column:
    """``c`` trimmed, replaced by the canonical spelling it equals ignoring case."""
    trimmed = stripped(c)
    out = trimmed
    for s in reversed(spellings):
        out = F.when(F.lower(trimmed) == s.lower(), F.lit(s)).otherwise(out)
    return out


def clean_ticket_categories(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with trimmed, standardised priority, status and root cause, and ``changed``.

    A root cause takes the most frequent trimmed spelling of all values equal to
    it ignoring case (ties to the smallest in binary order), each ticket counting once.
    """
    cause = F.col("root_cause")
    # A hash stands for a ticket's other columns, so that only its cause is shuffled to count it.
    causes = distinct_rows(tickets.select("ticket_id", "root_cause", F.xxhash64(*tickets.columns).alias("_row")), "ticket_id")
    spellings = (
        causes.where(cause.isNotNull())
        .groupBy(F.lower(stripped(cause)).alias("_cause_key"), stripped(cause).alias("_spelling"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = Window.partitionBy("_cause_key").orderBy(F.col("_n").desc(), F.col("_spelling").asc())
    winners = computed_once(spellings.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1).select(
        "_cause_key", F.col("_spelling").alias("_clean_cause")))
    t = distinct_rows(tickets, "ticket_id").withColumn("_cause_key", F.lower(stripped(cause)))
    t = join_dimension(t, winners, "_cause_key", "ticket_id")
    cleaned = t.select(
        *[c for c in tickets.columns if c not in ("priority", "status", "root_cause")],
        canonical(F.col("priority"), PRIORITIES).alias("priority"),
        canonical(F.col("status"), STATUSES).alias("status"),
        F.col("_clean_cause").alias("root_cause"),
        F.col("priority").alias("_p0"), F.col("status").alias("_s0"), F.col("root_cause").alias("_c0"),
    )
    changed = (~F.col("priority").eqNullSafe(F.col("_p0")) | ~F.col("status").eqNullSafe(F.col("_s0"))
               | ~F.col("root_cause").eqNullSafe(F.col("_c0")))
    return cleaned.withColumn("changed", changed).select(*tickets.columns, "changed")


def check_resolved_dates(tickets: DataFrame) -> DataFrame:
    """Distinct tickets whose resolved_date is not created_date plus whole days of resolution hours."""
    hours = F.col("resolution_hours")
    expected = F.date_add(F.col("created_date"), F.floor(hours / 24).cast("int"))
    t = distinct_rows(tickets, "ticket_id").withColumn("expected_resolved_date", expected)
    return t.where(~F.col("resolved_date").eqNullSafe(F.col("expected_resolved_date"))).select(
        "ticket_id", "status", "created_date", "resolution_hours", "resolved_date", "expected_resolved_date")


def reconcile_row_counts(frames: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Row count per table against an expected count: 'OK' when equal, else 'CHECK'."""
    parts = []
    for name, df in frames.items():
        want = expected.get(name)
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        status = F.lit("CHECK") if want is None else F.when(F.col("row_count") == F.lit(want), "OK").otherwise("CHECK")
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count", status.alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_names(customers: DataFrame) -> DataFrame:
    """Names held by two or more customer ids, compared exactly, with those ids ascending."""
    g = customers.groupBy("customer_name").agg(
        F.count_distinct("customer_id").alias("id_count"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return g.where(F.col("id_count") > 1).orderBy("customer_name")
