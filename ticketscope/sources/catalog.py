"""Catalog set-up and loading: typed tables in a database, written without repeated rows.

Tables are Parquet tables at an explicit location.  Replacing a table's rows
writes a complete new folder beside the present one and then points the table to
it, so a write that fails leaves the old rows, and reports under way go on reading
the folder they began with.  Folders that no table names any more are left for the
cluster's own clean-up.

The three tables keyed by ticket (tickets, feedback, change feed) can be
bucketed on ticket_id.  Reports read from such a database join feedback to
tickets bucket by bucket: neither side is shuffled for the fan-out join, only
the small per-customer or per-engineer partial sums are.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.operators import quality
from ticketscope.operators.rollup import distinct_rows
from ticketscope.sources.files import read_csv
from ticketscope.sources.tables import KEYS, SCHEMAS, SupportTables, tables_from_catalog

COLUMN_LISTING = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("position", T.IntegerType()),
])


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def database_location(spark: SparkSession, database: str) -> str:
    """Folder that holds the database's tables: ``<warehouse>/<database>.db``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{database}.db"


# Tables that carry ticket_id and are joined on it.
TICKET_KEYED = ("tickets", "customer_feedback", "ticket_updates")


def create_table_if_absent(spark: SparkSession, database: str, name: str, schema: T.StructType,
                           folder: str, partitioned_by: list[str] | None = None,
                           bucket_by: str | None = None, buckets: int | None = None) -> None:
    """Create one Parquet table at ``folder`` unless the catalog already has it."""
    full = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        return
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    partition = f" PARTITIONED BY ({', '.join(_quote(c) for c in partitioned_by)})" if partitioned_by else ""
    clustering = f" CLUSTERED BY ({_quote(bucket_by)}) INTO {buckets} BUCKETS" if bucket_by and buckets else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet{partition}{clustering} "
              f"LOCATION '{folder}'")


def create_support_schema(spark: SparkSession, database: str,
                          schemas: Mapping[str, T.StructType] = SCHEMAS,
                          location: str | None = None, buckets: int | None = None) -> DataFrame:
    """Create the database and the support tables if absent; list their columns.

    Existing tables and their rows are left untouched, so running it twice is
    harmless.  With ``buckets``, the ticket-keyed tables are bucketed on ticket_id.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    root = location or database_location(spark, database)
    for name, schema in schemas.items():
        keyed = name in TICKET_KEYED and "ticket_id" in schema.fieldNames()
        create_table_if_absent(spark, database, name, schema, f"{root}/{name}",
                               bucket_by="ticket_id" if keyed else None, buckets=buckets if keyed else None)
    present = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    missing = [n for n in schemas if n not in present]
    if missing:
        raise RuntimeError(f"tables missing after set-up in {database}: {missing}")
    rows = []
    for name in schemas:
        for pos, field in enumerate(spark.table(f"{_quote(database)}.{_quote(name)}").schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), pos))
    return spark.createDataFrame(rows, COLUMN_LISTING)


def replace_table_rows(df: DataFrame, database: str, name: str) -> None:
    """Replace all rows of an existing table by those of ``df`` (columns matched by name), or none if the write fails."""
    spark = df.sparkSession
    full = f"{_quote(database)}.{_quote(name)}"
    version = _version_of(name)
    staged, folder = f"{_quote(database)}.{_quote(version)}", f"{table_folder(spark, full).rsplit('/', 1)[0]}/{version}"
    spark.sql(f"CREATE TABLE {staged} LIKE {full} LOCATION '{folder}'")
    try:
        df.select(*spark.table(full).columns).write.insertInto(staged)
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
    finally:
        # Forgets the second name only: files at an explicit location stay.
        spark.sql(f"DROP TABLE {staged}")


def _version_of(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, full_name: str) -> str:
    """The folder that a table's files are in."""
    return spark.sql(f"DESCRIBE FORMATTED {full_name}").where("col_name = 'Location'").tail(1)[0].data_type.rstrip("/")


def save_table(df: DataFrame, database: str, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as ``database.name``, replacing any earlier version, and return the stored table.

    Where the columns changed, the table is declared anew once its new rows are complete.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    root = location or database_location(spark, database)
    full = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}") and \
            [f.simpleString() for f in spark.table(full).schema.fields] == [f.simpleString() for f in df.schema.fields]:
        replace_table_rows(df, database, name)
    else:
        folder = f"{root}/{_version_of(name)}"
        df.write.parquet(folder)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        create_table_if_absent(spark, database, name, df.schema, folder)
    return spark.table(full)


def load_support_tables(raw: SupportTables, database: str, strict: bool = False,
                        location: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load the six raw tables into ``database`` without whole-row repeats and report counts.

    Rows are stored exactly as read (no trimming or correcting), so the stored
    count is the number of distinct rows.  A strict load validates the raw
    tables first and raises before writing anything.  After writing, the stored
    tables are validated and the report is kept as ``<database>.validation_report``.
    ``buckets`` buckets the ticket-keyed tables on ticket_id (see the module notes).
    """
    spark = raw.tickets.sparkSession
    frames = raw.by_name()
    if strict:
        quality.assert_valid(quality.validate_support_tables(raw))
    create_support_schema(spark, database, {n: df.schema for n, df in frames.items()}, location, buckets)
    for name, df in frames.items():
        if buckets and "ticket_id" in df.columns:
            # Copies share their ticket, and each task then writes one bucket's file, not one for every bucket.
            rows = df.repartition(buckets, "ticket_id").distinct()
        else:
            rows = distinct_rows(df, KEYS[name])
        replace_table_rows(rows, database, name)
    stored = tables_from_catalog(spark, database)
    save_table(quality.validate_support_tables(stored), database, "validation_report", location)
    counts = []
    for name, df in frames.items():
        counts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                             F.lit(0).cast("bigint").alias("rows_written")))
        counts.append(stored.by_name()[name].agg(F.lit(name).alias("table_name"),
                                                 F.lit(0).cast("bigint").alias("rows_read"),
                                                 F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(F.sum("rows_read").alias("rows_read"),
                                         F.sum("rows_written").alias("rows_written"))


def import_csv_tables(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType], database: str) -> DataFrame:
    """Load ``<folder>/<table>.csv`` of every table into typed tables, replacing earlier ones, and count what arrived.

    Returns rows, nulls and characters per table and column, taken from the stored tables.
    Where fields hold line breaks, each file is read by one task: such large tables should
    come as folders of several files.
    """
    counted = []
    for name, schema in schemas.items():
        stored = save_table(read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema, line_breaks=True), database, name)
        counted.append(column_counts(stored, name))
    return reduce(DataFrame.unionByName, counted)


def column_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and characters (of strings) in each column of a table, from one scan."""
    rows, cells = F.count(F.lit(1)), []
    for field in df.schema:
        text = isinstance(field.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if text else F.lit(None).cast("long")
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"), rows.alias("rows_loaded"),
            (rows - F.count(field.name)).alias("null_values"), characters.alias("text_characters")))
    return df.agg(F.array(*cells).alias("cells")).select(F.lit(name).alias("table_name"), F.inline("cells"))
