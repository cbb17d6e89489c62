"""Structured Streaming versions of three running reports.

* :func:`show_audience_stream` -- per show, distinct viewers, engaged viewers
  and rows received, as view rows arrive (late rows included).
* :func:`host_weekly_sales_stream` -- per host and show week, orders, items
  and sales from the order stream, each order counted once however often it
  arrives, and late orders restated into their show's week.
* :func:`loyalty_milestones_stream` -- when a viewer became a repeat or a loyal
  viewer of a host, with dates corrected by late view rows.

Exact distinct counts and the de-duplication of orders need every key seen so
far.  The streams keep none of it in memory: each micro-batch is reduced on its
own and written by ``foreachBatch`` to a folder named after its batch id, and the
report is a plain aggregate over these folders.  When a stream restarts and
replays a batch it rewrites the same folder, and its checkpoint stops it from
reprocessing committed batches -- so rows are never lost or counted twice.  The
report is independent of arrival order and of how rows were split into batches;
an order may also arrive before its show.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.columns import cents_to_money, engaged_test, week_label, zero
from hostlens.operators.merge import table_exists
from hostlens.plans.audience_growth import loyalty_milestones
from hostlens.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of table ``name`` with its declared schema.  ``path`` is
    a folder where new files land, or a glob; ``max_files`` bounds the files of a
    micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def single_file_glob(root: str, name: str) -> str:
    """A glob matching exactly ``root/<name>.parquet``; the file source reads
    globs, and this one matches the single file of a table."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _run(stream: DataFrame, out: str, checkpoint: str, per_batch: Callable[[DataFrame], DataFrame]) -> None:
    """Runs ``stream`` over the available input, writing what ``per_batch`` makes
    of each micro-batch to ``out/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def show_audience_stream(spark: SparkSession, views: DataFrame, folder: str) -> DataFrame:
    """Runs the audience stream to the end of the available input and
    returns the running report: show_id, viewers, engaged_viewers,
    rows_received."""
    _run(
        views.select("show_id", "viewer_id", engaged_test().alias("engaged")),
        f"{folder}/viewers", f"{folder}/checkpoints/viewers",
        lambda b: b.groupBy("show_id", "viewer_id").agg(F.max("engaged").alias("engaged"), F.count("*").alias("rows")),
    )
    return show_audience_report(spark, folder)


def show_audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over everything the audience stream has written."""
    if not table_exists(spark, f"{folder}/viewers"):
        return spark.createDataFrame([], "show_id bigint, viewers bigint, engaged_viewers bigint, rows_received bigint")
    return (
        spark.read.parquet(f"{folder}/viewers")
        .groupBy("show_id", "viewer_id")
        .agg(F.max("engaged").alias("engaged"), F.sum("rows").alias("rows"))
        .groupBy("show_id")
        .agg(
            F.count("viewer_id").alias("viewers"),
            F.count_if(F.col("engaged") & F.col("viewer_id").isNotNull()).alias("engaged_viewers"),
            F.sum("rows").alias("rows_received"),
        )
    )


def host_weekly_sales_stream(spark: SparkSession, orders: DataFrame, shows: DataFrame, folder: str) -> DataFrame:
    """Runs the order stream to the end of the available input and returns
    the running report: creator_id, show_start_week, total_orders,
    total_order_items, total_order_gmv.

    An order counts once however often it arrives, in its show's week however
    late it arrives."""
    _run(
        orders.where(F.col("show_id").isNotNull()).select("order_id", "show_id", "order_number_items", "order_gmv_usd"),
        f"{folder}/received", f"{folder}/checkpoints/received",
        lambda b: b.dropDuplicates(["order_id"]),
    )
    return host_weekly_sales_report(spark, shows, folder)


def host_weekly_sales_report(spark: SparkSession, shows: DataFrame, folder: str) -> DataFrame:
    """The report over every order the sales stream has written, with the shows
    known now."""
    if not table_exists(spark, f"{folder}/received"):
        schema = ("creator_id bigint, show_start_week string, total_orders bigint, "
                  "total_order_items bigint, total_order_gmv decimal(38,2)")
        return spark.createDataFrame([], schema)
    started = shows.where(F.col("start_at").isNotNull()).select(
        "show_id", "creator_id", week_label("start_at").alias("show_start_week")
    )
    return (
        spark.read.parquet(f"{folder}/received")
        .dropDuplicates(["order_id"])
        .join(started, "show_id")
        .groupBy("creator_id", "show_start_week")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum(zero("order_number_items")).alias("total_order_items"),
            cents_to_money(F.sum(zero("order_gmv_usd"))).alias("total_order_gmv"),
        )
    )


def loyalty_milestones_stream(spark: SparkSession, views: DataFrame, shows: DataFrame, folder: str) -> DataFrame:
    """Runs the view stream to the end of the available input and returns the running
    report: creator_id, viewer_id, milestone, reached_at.

    A late view can add a milestone or move one to an earlier date, as the visits
    behind it gain a number; it never removes one."""
    _run(
        views.where(F.col("viewer_id").isNotNull()).select("show_id", "viewer_id"),
        f"{folder}/visits", f"{folder}/checkpoints/visits",
        lambda b: b.distinct(),
    )
    return loyalty_milestones_report(spark, shows, folder)


def loyalty_milestones_report(spark: SparkSession, shows: DataFrame, folder: str) -> DataFrame:
    """The report over every visit the milestone stream has written, with the shows
    known now."""
    if not table_exists(spark, f"{folder}/visits"):
        return spark.createDataFrame([], "creator_id bigint, viewer_id bigint, milestone int, reached_at timestamp_ntz")
    return loyalty_milestones(spark.read.parquet(f"{folder}/visits"), shows)
