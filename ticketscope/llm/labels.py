"""Labelled documents: which may be learned from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of ``parts`` that no model may learn from; ids that are null do."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(True))


def learnable(labels: DataFrame, label: str, parts: int, part: int) -> DataFrame:
    """doc_id and label (0 or 1) of the rows to learn from; null labels drop out, and of repeated rows one stays."""
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
