"""Where jobs keep intermediate and output data.

Lineage is cut, and streaming progress is kept, under the shared folder the
cluster names in ``spark.checkpoint.dir``.  When a session names none, jobs use
``<spark.sql.warehouse.dir>/_checkpoints``, beside the catalog's own tables,
never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered with the SparkContext."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, for small results that a report uses more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as Parquet under the checkpoint folder, for large results used more than once."""
    folder = job_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root (a fresh one unless ``run_id`` is given)."""
    return f"{checkpoint_root(spark)}/ticketscope/{job}/{run_id or uuid.uuid4().hex}"
