"""Whole-table replacement for derived tables.

The reporting jobs rebuild each derived table in full on every run.  A table
is a Parquet folder under a store root; :meth:`TableStore.replace` overwrites
it with Spark's committed write, so a run that dies half way and is started
again ends with exactly the rows of one clean run, never appended or mixed
rows.  Reading the stored table back also cuts the lineage of the long plan
that built it, so later reports do not recompute it and an executor lost
later only costs the stages after the write.

The store root must be a folder every executor can reach.  By default it sits
below the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.session import ensure_checkpoint_dir


def default_store_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/hostlens_tables``; the setting must exist."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no store root given and spark.checkpoint.dir is not set; "
            "pass a shared folder for the derived tables"
        )
    return root.rstrip("/") + "/hostlens_tables"


def stored(frame: DataFrame) -> DataFrame:
    """Write a result once and read it back, so that later steps neither repeat
    the work nor lose it with an executor.  The folder is new each time, below
    ``spark.checkpoint.dir``, and goes with the session's other checkpoints."""
    path = f"{ensure_checkpoint_dir(frame.sparkSession)}/stored-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class TableStore:
    """Named Parquet tables below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored rows.

        ``partition_by`` lays the table out by period so that later readers
        filtering on it prune whole folders; rows of a period meet
        first, so that it has few files.  The stored rows come back with
        the original column order and types.
        """
        rows = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        stored = self.spark.read.schema(schema).parquet(self.path(name))
        return stored.select(*[f.name for f in schema.fields])
