"""Business measures as Column expressions.

Every report is built from these few definitions, so a rule such as "hours
equal to the SLA meet it" or "percentages are rounded half away from zero on
the exact quotient" lives in exactly one place.  All of them are built-in Spark
expressions: they stay inside whole-stage code generation and never call back
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category spellings of the support system, in business order.
PRIORITIES = ["Critical", "High", "Medium", "Low"]
STATUSES = ["Open", "In Progress", "Closed"]
# Agreed resolution limit, in hours, for each priority.
SLA_HOURS = {"Critical": 4, "High": 8, "Medium": 24, "Low": 72}

CLOSED = "Closed"
UNRESOLVED = ["Open", "In Progress"]

# Wide enough for any row count or sum of hours, so the quotient is exact.
_EXACT = "decimal(20,0)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_closed() -> Column:
    return F.col("status") == CLOSED


def is_unresolved() -> Column:
    return F.col("status").isin(*UNRESOLVED)


def met_sla() -> Column:
    """Resolved within the SLA; hours equal to the limit count as met.  NULL when either is NULL."""
    return F.col("resolution_hours") <= F.col("sla_hours")


def breached_sla() -> Column:
    return F.col("resolution_hours") > F.col("sla_hours")


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (never NULL) on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, weight: Column | None = None) -> Column:
    """``SUM(CASE WHEN cond THEN weight ELSE 0 END)``: NULL on empty input, like SQL."""
    return F.sum(F.when(cond, weight if weight is not None else F.lit(1)).otherwise(F.lit(0)))


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` computed exactly in decimal and rounded half away from zero.

    Doubles disagree at ties (201/200 is 1.005 only in decimal), so the quotient
    is taken between exact decimals and rounded once before becoming a double.
    A zero or NULL denominator gives NULL.
    """
    q = F.try_divide(col_or(num).cast(_EXACT), col_or(den).cast(_EXACT))
    return F.round(q, places).cast("double")


def percentage(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den``, exact; the factor 100 is applied to the integer numerator."""
    return exact_ratio(col_or(num) * F.lit(100), den, places)


def exact_mean(c: str | Column, places: int) -> Column:
    """Mean of the non-NULL values, exact and rounded; NULL when there are none."""
    return exact_ratio(F.sum(col_or(c)), F.count(col_or(c)), places)


def month_of(c: str | Column = "created_date") -> Column:
    """Calendar month as 'yyyy-MM'; NULL for a NULL date."""
    return F.date_format(col_or(c), "yyyy-MM")


def priority_position(c: str | Column = "priority") -> Column:
    """Position in Critical, High, Medium, Low; 0 for any other value and for NULL.

    Sorting on it puts unknown spellings and NULL first, then the business order.
    """
    pos = F.array_position(F.array(*[F.lit(p) for p in PRIORITIES]), col_or(c))
    return F.coalesce(pos, F.lit(0))


def equals_ignoring_case_and_accents(c: str | Column, value: str) -> Column:
    """Compare a column with an argument the way a case- and accent-insensitive database would."""
    return F.collate(col_or(c), "UNICODE_CI_AI") == F.lit(value)


def add_whole_days_of_hours(date: str | Column, hours: str | Column) -> Column:
    """``date`` plus ``floor(hours / 24)`` days: the part below one day is dropped."""
    days = F.floor(col_or(hours) / F.lit(24)).cast("int")
    return F.date_add(col_or(date), days)
