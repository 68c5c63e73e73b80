"""Aggregate at the fact grain first, then join dimensions.

Every report measure here is a count, a sum or a quotient of two sums, so it
can be computed in two steps: partial sums per dimension key (customer_id,
engineer_id, product_id ...) and then re-summed per dimension attribute
(customer name, team ...).  The first step runs as a map-side partial
aggregate, so a customer holding a tenth of all tickets is collapsed to one row
per task before any shuffle, and the joins that follow see one row per key
instead of one row per ticket.

Feedback fan-out (a ticket with k feedback rows counts k times in a left join)
is reproduced exactly with a weight: feedback is first reduced to one row per
ticket_id, and each ticket row then carries ``w = max(k, 1)`` plus the sums of
its ratings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import (
    breached_sla,
    count_when,
    is_closed,
    is_unresolved,
    met_sla,
    month_of,
)
from ticketscope.sources.tables import SupportTables


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Every whole row once.  Copies of a row share its ``key``, so rows first meet by key.

    No task then gathers distinct rows before the shuffle, where hardly any repeat, and a
    later join on ``key`` shuffles them no further.
    """
    return df.repartition(key).distinct()


def feedback_per_ticket(feedback: DataFrame) -> DataFrame:
    """One row per rated ticket: feedback rows, rating sum and count, and low ratings.

    A join with tickets looks these few rows up by hash, so that the far more numerous tickets
    stream past and no task holds its share of them to sort it.
    """
    return (
        feedback.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("fb_rows"),
            F.sum("rating").alias("fb_rating_sum"),
            F.count("rating").alias("fb_rating_n"),
            count_when(F.col("rating") <= 2).alias("fb_low"),
        )
        .hint("shuffle_hash")
    )


def each_ticket_once(tickets: DataFrame, *columns: str) -> DataFrame:
    """ticket_id and the named columns, one row per ticket; rows that repeat a ticket are copies.

    The result is partitioned by ticket_id, so a join with feedback shuffles tickets no further.
    """
    return tickets.select("ticket_id", *columns).repartition("ticket_id").dropDuplicates(["ticket_id"])


def ratings_per_ticket(feedback: DataFrame) -> DataFrame:
    """``feedback_per_ticket`` with every feedback row counted once."""
    return feedback_per_ticket(feedback.select("feedback_id", "ticket_id", "rating").distinct())


def with_feedback_fanout(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    """Ticket rows left-joined to their per-ticket feedback totals, with the fan-out weight ``w``."""
    return tickets.join(feedback_per_ticket(feedback), "ticket_id", "left").withColumn(
        "w", F.coalesce(F.col("fb_rows"), F.lit(1))
    )


def rated_tickets(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    """Ticket rows inner-joined to their per-ticket feedback totals (every pair counted)."""
    return tickets.join(feedback_per_ticket(feedback), "ticket_id", "inner")


def _partial(name: str, w: Column) -> Column:
    hours = F.col("resolution_hours")
    status = F.col("status")
    exprs = {
        "rows": F.sum(w),
        "open_rows": F.sum(F.when(status == "Open", w).otherwise(0)),
        "unresolved_rows": F.sum(F.when(is_unresolved(), w).otherwise(0)),
        "closed_rows": F.sum(F.when(is_closed(), w).otherwise(0)),
        "critical_rows": F.sum(F.when(F.col("priority") == "Critical", w).otherwise(0)),
        "met_rows": F.sum(F.when(met_sla(), w).otherwise(0)),
        "breach_rows": F.sum(F.when(breached_sla(), w).otherwise(0)),
        "hours_sum": F.sum(hours * w),
        "hours_n": F.sum(F.when(hours.isNotNull(), w).otherwise(0)),
        "fastest_hours": F.min(hours),
        "slowest_hours": F.max(hours),
        # Ratings: the per-ticket sums already hold one term per feedback row.
        "fb_rows": F.sum("fb_rows"),
        "rating_sum": F.sum("fb_rating_sum"),
        "rating_n": F.sum("fb_rating_n"),
        "low_ratings": F.sum("fb_low"),
        "first_date": F.min("created_date"),
        "last_date": F.max("created_date"),
    }
    return exprs[name].alias(name)


_RESUM = {"first_date": F.min, "last_date": F.max, "fastest_hours": F.min, "slowest_hours": F.max}


def partial_sums(df: DataFrame, keys: Sequence[str | Column], names: Iterable[str],
                 weight: str | None = None) -> DataFrame:
    """Group ticket rows by ``keys`` and compute the named partial sums.

    ``weight`` names the fan-out column; without it every row counts once.
    """
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*keys).agg(*[_partial(n, w) for n in names])


def resum(df: DataFrame, keys: Sequence[str | Column], names: Iterable[str]) -> DataFrame:
    """Combine partial sums at a coarser grain (sums add; dates and hours at either end take min and max)."""
    return df.groupBy(*keys).agg(*[_RESUM.get(n, F.sum)(n).alias(n) for n in names])


# Ticket columns of few values, and the sums that reports take by them.
CATEGORIES = ["status", "priority", "root_cause", "month"]
CATEGORY_SUMS = ["rows", "closed_rows", "critical_rows", "met_rows", "breach_rows", "hours_sum", "hours_n",
                 "fastest_hours", "slowest_hours"]


def _by_categories(tickets: DataFrame, keys: Sequence[str], names: Iterable[str]) -> DataFrame:
    return partial_sums(tickets, [month_of().alias(k) if k == "month" else k for k in keys], names)


def _by_all_categories(m: SupportTables) -> DataFrame:
    return _by_categories(m.tickets, CATEGORIES, CATEGORY_SUMS)


def category_sums(m: SupportTables, keys: Sequence[str], names: Iterable[str], closed: bool = False) -> DataFrame:
    """Partial sums of tickets, or of Closed ones only, by some of ``CATEGORIES``.

    Where the tables serve many reports, tickets are scanned once for all of them and each
    report adds up the few rows that came of it.
    """
    rows = m.tickets if m.kept is None else m.shared(_by_all_categories)
    rows = rows.where(is_closed()) if closed else rows
    return _by_categories(rows, keys, names) if m.kept is None else resum(rows, keys, names)


def join_spread(facts: DataFrame, dims: DataFrame, key: str, spread_by: str, parts: int = 32) -> DataFrame:
    """Left join of raw facts to a dimension's columns, with each key's facts spread over ``parts`` tasks.

    The dimension is repeated once for every part, so a key that holds a large share of
    the facts never meets in one task.  The repeated rows are never broadcast: Spark's size
    estimate leaves their number out, so they could fill the driver.
    """
    slot = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    repeated = dims.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return facts.withColumn("_slot", slot).join(repeated, [key, "_slot"], "left").drop("_slot")


# Dimensions up to this many rows are sent to every executor whole.
BROADCAST_ROWS = 500_000


def join_dimension(facts: DataFrame, dims: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of raw facts to the columns of a stored dimension.

    A small dimension is broadcast as it is and the facts stay where they are; a larger one
    is joined by ``join_spread``.
    """
    if dims.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(dims), key, "left")
    return join_spread(facts, dims, key, spread_by)
