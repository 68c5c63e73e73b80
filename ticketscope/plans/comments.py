"""What customers write in their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.measures import count_when, percentage
from ticketscope.sources.tables import SupportTables


def complaint_phrases(m: SupportTables, words: int = 3, min_feedback: int = 20) -> DataFrame:
    """Phrases of dissatisfied customers (rating 2 or less), with how many satisfied ones (4 or more) use them too.

    A phrase is ``words`` neighbouring words, counted once a comment; case, punctuation and
    white space don't matter.  Phrases in fewer than ``min_feedback`` comments are left out.
    """
    rated = m.feedback.where(F.col("comments").isNotNull() & ((F.col("rating") <= 2) | (F.col("rating") >= 4))).distinct()
    found = rated.select("rating", F.regexp_extract_all(F.lower("comments"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)).alias("w"))
    starts = F.sequence(F.lit(1), F.size("w") - words + 1)
    phrases = F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("w", i, words), " ")))
    each = found.where(F.size("w") >= words).select("rating", F.explode(phrases).alias("phrase"))
    counts = each.groupBy("phrase").agg(count_when(F.col("rating") <= 2).alias("dissatisfied"), count_when(F.col("rating") >= 4).alias("satisfied"))
    everyone = F.col("dissatisfied") + F.col("satisfied")
    return counts.where(everyone >= min_feedback).withColumn("dissatisfied_pct", percentage("dissatisfied", everyone)).orderBy("phrase")
