"""File formats: the dimension CSV files and the month-partitioned ticket archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.functions.measures import month_of


# Rows of one CSV file, so that many tasks can share the reading of a large table.
ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write a CSV folder with a header row.

    Fields holding the delimiter or quotes are quoted, quotes inside doubled; leading and trailing
    spaces are kept (Spark trims them on write unless told otherwise); NULL is
    an empty field and an empty string is ``""``.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"')
       .option("lineSep", line_sep)
       .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
       .csv(path))


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV files holds a line break: a line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read a CSV folder or file with a declared schema, failing on any malformed row.

    LF and CRLF line ends both work, and no carriage return is left on the last column.
    An unquoted empty field is NULL and a quoted one (``""``) is the empty string:
    the NULL marker is set to a character that never occurs, so the two stay apart.
    ``line_breaks`` allows them inside quoted fields, where they stay as they are.  Only files
    that do hold some are read by one task each; others are split.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "\u0000")
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("multiLine", line_breaks and fields_span_lines(spark, path))
            .option("maxCharsPerColumn", -1)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


# Tasks, and so files, that a month's tickets are spread over.
MONTH_PARTS = 16


def gathered_by_month(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with their ``month``, each month's in at most ``MONTH_PARTS`` tasks.

    Copies of a ticket share its month and part, so one shuffle serves both ends.
    """
    part = F.pmod(F.xxhash64("ticket_id"), F.lit(MONTH_PARTS))
    placed = tickets.withColumns({"month": month_of(), "_part": part}).repartition("month", "_part")
    return placed.distinct().drop("_part")


def archive_tickets_by_month(tickets: DataFrame, path: str) -> DataFrame:
    """Write distinct tickets to ``path`` partitioned by creation month; return rows per stored partition.

    Only the months present in ``tickets`` are replaced (dynamic partition
    overwrite), so re-archiving one month leaves the others as they were.  A
    NULL creation date goes to its own partition.
    """
    spark = tickets.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        gathered_by_month(tickets).write.mode("overwrite").partitionBy("month").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    stored = spark.read.option("basePath", path).parquet(path)
    return stored.groupBy(F.col("month").cast("string").alias("month")).agg(
        F.count(F.lit(1)).alias("ticket_count")).orderBy(F.col("month").asc_nulls_first())
