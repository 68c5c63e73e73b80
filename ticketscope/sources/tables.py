"""The six support tables: declared schemas and a reader.

Tables are read with their declared schema, so Spark never infers one and the
scan only touches the columns a report needs (the Parquet reader prunes columns
and receives pushed-down filters).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketscope.sources.files import read_csv
from ticketscope.sources.storage import stored_once

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("subscription_plan", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("release_version", T.StringType()),
])

ENGINEERS = T.StructType([
    T.StructField("engineer_id", T.LongType()),
    T.StructField("engineer_name", T.StringType()),
    T.StructField("team", T.StringType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("engineer_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("resolved_date", T.DateType()),
    T.StructField("sla_hours", T.IntegerType()),
    T.StructField("resolution_hours", T.IntegerType()),
    T.StructField("root_cause", T.StringType()),
])

FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comments", T.StringType()),
])

UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("engineer_id", T.LongType()),
    T.StructField("resolution_hours", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# When tickets were opened, by the clock; only the response times need it.
OPENINGS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

# Table name -> schema, dimensions before the facts that refer to them.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "support_engineers": ENGINEERS,
    "tickets": TICKETS,
    "customer_feedback": FEEDBACK,
    "ticket_updates": UPDATES,
}

# Tables that may also come as CSV files.
DIMENSIONS = ("customers", "products", "support_engineers")

# Primary key of each table (the change feed's key is its event id).
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "support_engineers": "engineer_id",
    "tickets": "ticket_id",
    "customer_feedback": "feedback_id",
    "ticket_updates": "update_id",
}


@dataclass(frozen=True)
class SupportTables:
    """The model every report reads: one fact, its change feed, feedback and three dimensions."""

    tickets: DataFrame
    customers: DataFrame
    products: DataFrame
    engineers: DataFrame
    feedback: DataFrame
    updates: DataFrame
    # What several reports of one run need, by the function that gives it; None where each report works out its own.
    kept: dict[Callable, DataFrame] | None = None

    def for_many_reports(self) -> "SupportTables":
        """These tables for reports that run one after the other: what they share is computed once."""
        return replace(self, kept={})

    def shared(self, build: Callable[["SupportTables"], DataFrame]) -> DataFrame:
        """``build`` of these tables, stored at its first use if they serve many reports."""
        if self.kept is None:
            return build(self)
        if build not in self.kept:
            self.kept[build] = stored_once(build(self))
        return self.kept[build]

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "support_engineers": self.engineers,
            "tickets": self.tickets,
            "customer_feedback": self.feedback,
            "ticket_updates": self.updates,
        }

    @staticmethod
    def from_names(frames: dict[str, DataFrame]) -> "SupportTables":
        return SupportTables(
            tickets=frames["tickets"],
            customers=frames["customers"],
            products=frames["products"],
            engineers=frames["support_engineers"],
            feedback=frames["customer_feedback"],
            updates=frames["ticket_updates"],
        )

    def replace(self, **frames: DataFrame) -> "SupportTables":
        current = {
            "tickets": self.tickets, "customers": self.customers, "products": self.products,
            "engineers": self.engineers, "feedback": self.feedback, "updates": self.updates,
        }
        current.update(frames)
        return SupportTables(**current)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table from ``folder/<name>.parquet``, or else from ``<name>.csv``, with its declared schema."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or name not in DIMENSIONS:
            raise
        return read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name])


def read_support_tables(spark: SparkSession, folder: str) -> SupportTables:
    """All six tables of a folder.  Reading is lazy: nothing is scanned until a report runs."""
    return SupportTables.from_names({n: read_table(spark, folder, n) for n in SCHEMAS})


def tables_from_catalog(spark: SparkSession, database: str) -> SupportTables:
    """The six tables as stored in a catalog database by the loader."""
    return SupportTables.from_names({n: spark.table(f"{database}.{n}") for n in SCHEMAS})
