"""Sinks for streaming results that change over time.

``VersionedTable`` keeps a result table as one Parquet version per
micro-batch: ``<root>/v=<batch_id>``.  A batch reads the previous version,
replaces the rows whose keys it changed, and writes its own version; a
re-executed batch (after a restart) rewrites the same version from the same
inputs, so the result never counts anything twice.  ``<root>/_latest`` lists the
complete versions; readers take the newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LATEST = T.StructType([T.StructField("version", T.LongType())])


class VersionedTable:
    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def latest_version(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.schema(_LATEST).parquet(f"{self.root}/_latest").agg(F.max("version").alias("version")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row["version"] is None else int(row["version"])

    def read(self, spark: SparkSession) -> DataFrame | None:
        version = self.latest_version(spark)
        return None if version is None else spark.read.parquet(self._version_path(version))

    def _commit(self, spark: SparkSession, version: int) -> None:
        # Later versions are added beside earlier ones: a stop while writing leaves the last one readable.
        mode = "append" if version else "overwrite"
        spark.createDataFrame([(version,)], _LATEST).coalesce(1).write.mode(mode).parquet(f"{self.root}/_latest")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the previous version with ``changed`` rows replacing theirs by key."""
        spark = changed.sparkSession
        if batch_id == 0:
            merged = changed
        else:
            # Batches are numbered without gaps, so a replayed one starts from the same version again.
            old = spark.read.parquet(self._version_path(batch_id - 1))
            cond = [old[k].eqNullSafe(changed[k]) for k in self.keys]
            merged = old.join(changed, cond, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))
        self._commit(spark, batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id`` holding exactly ``rows``."""
        rows.write.mode("overwrite").parquet(self._version_path(batch_id))
        self._commit(rows.sparkSession, batch_id)
