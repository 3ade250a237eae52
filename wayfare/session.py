"""Session helpers: shared work folders and tables written between steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Where the session names none, a folder under the
    warehouse is used, which executors share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(WAREHOUSE_CONF).rstrip("/") + "/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the work root and return it read back.

    Cuts the lineage so that later steps neither repeat the work nor depend on
    executors that may be lost, and gives the planner the table's true size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
