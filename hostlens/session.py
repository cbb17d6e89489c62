"""Spark session settings the jobs are tuned for.

On a cluster the session comes from the platform; these are the settings that
matter to the jobs and should be present there too:

* adaptive execution with partition coalescing and skew-join splitting, so a
  hot host or show is split across tasks and small shuffles are merged;
* a runtime broadcast threshold, so a dimension is broadcast only when its
  measured size is below it, with a sort-merge join otherwise;
* session time zone UTC (the data is zone-less, but literals are not);
* ``spark.checkpoint.dir`` on shared storage, below which derived tables are
  stored;
* file splits of at most 16 MB and post-shuffle partitions of about 8 MB.  Rows
  of ids and flags compress well: sorted or grouped they take up to 50 times
  their shuffled size, so larger shares would not fit an executor's memory;
* AQE merging partitions toward that size rather than toward one per core.

:func:`fit_tasks` brings a session to these sizes as tables are read, and raises
``spark.sql.shuffle.partitions`` with the size of the largest one, so that a task's
memory does not grow with the tables.  AQE merges the small shuffles down.

:func:`local_session` builds such a session for tests and local runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
FILE_BYTES = 4 << 20  # of a table, for each shuffle partition
MOST_PARTITIONS = 20_000  # beyond these a shuffle has too many small blocks, and tasks may spill

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    **{name: str(size) for name, size in TASK_SIZES.items()},
}

# A local session works on small inputs with few cores: merge post-shuffle
# partitions only down to 64 KB and keep every core busy.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hostlens", **conf) -> SparkSession:
    """A local session with the job settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**CLUSTER_SETTINGS, **LOCAL_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def fit_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Fit the session's task sizes to a table with files of ``table_bytes``.

    The number of shuffle partitions only ever rises and the sizes only ever fall,
    so a session with finer settings keeps them."""
    wanted = min(-(-table_bytes // FILE_BYTES), MOST_PARTITIONS)
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, size in TASK_SIZES.items():
        if in_bytes(spark.conf.get(name)) > size:
            spark.conf.set(name, str(size))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local session without one gets a new folder on this machine."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
