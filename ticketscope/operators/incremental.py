"""Incremental, re-runnable appends into a catalog table.

The target is partitioned by load.  A run writes its rows into a folder of its own,
which the catalog does not know yet, and then adds it to the table in one step: readers
see all rows of a run or none, and what a stopped run left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.operators.rollup import distinct_rows
from ticketscope.sources import catalog, storage

LOAD = "load_id"
# Up to this many new keys are sent to every executor.
BROADCAST_KEYS = 1_000_000


def create_append_target(spark: SparkSession, database: str, table: str, schema: T.StructType) -> None:
    """Create an empty table for ``append_new_rows`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    folder = f"{catalog.database_location(spark, database)}/{table}"
    catalog.create_table_if_absent(spark, database, table, columns, folder, partitioned_by=[LOAD])


def appended_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of the target, without the column that tells the loads apart."""
    return spark.table(f"`{database}`.`{table}`").drop(LOAD)


def append_new_rows(rows: DataFrame, database: str, table: str, key: str) -> int:
    """Append the distinct rows of ``rows`` whose ``key`` is not yet in ``database.table``; return their number.

    A null key counts as a key like any other, so a rerun appends nothing twice.
    """
    spark, full, load = rows.sparkSession, f"`{database}`.`{table}`", uuid.uuid4().hex
    target = appended_rows(spark, database, table)
    fresh = rows
    if not target.isEmpty():
        # Only keys are compared with the target; whole rows move if their key is new.
        present = target.select(F.col(key).alias("_present"))
        new = storage.stored_once(rows.select(F.col(key).alias("_new")).join(
            present, F.col("_new").eqNullSafe(F.col("_present")), "left_anti").distinct())
        found = new.count()
        if not found:
            return 0
        fresh = rows.join(F.broadcast(new) if found <= BROADCAST_KEYS else new, F.col(key).eqNullSafe(F.col("_new")), "left_semi")
    fresh = distinct_rows(fresh, key).select(*target.columns)
    folder = f"{catalog.table_folder(spark, full)}/{LOAD}={load}"
    fresh.write.parquet(folder)
    appended = spark.read.schema(target.schema).parquet(folder).count()
    if appended:
        spark.sql(f"ALTER TABLE {full} ADD PARTITION ({LOAD} = '{load}') LOCATION '{folder}'")
    return appended
