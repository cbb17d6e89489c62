"""A check of the raw tables before a run: repeated rows and rows of unknown shows or users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.plans.incremental import run_folder
from hostlens.sources.store import TableStore
from hostlens.sources.tables import SCHEMAS, Sources

USER_COLUMNS = {"creator_id", "viewer_id", "host_id", "buyer_id", "follower_id", "user_id"}


def id_columns(name: str) -> dict[str, str]:
    """The columns of a raw table that name a show or a user, each with which of the two."""
    users = USER_COLUMNS | ({"id"} if name == "user_segments" else set())
    return {c: "show" if c == "show_id" else "user" for c in SCHEMAS[name].fieldNames() if c == "show_id" or c in users}


def unknown_ids(src: Sources) -> DataFrame:
    """``kind`` and ``id`` of every show that ``live_shows`` lacks and every user that
    ``user_milestones`` lacks, though some table names them.

    Tables are reduced to their distinct ids before anything is shuffled."""
    named = []
    for name in SCHEMAS:
        ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for c, kind in id_columns(name).items()])
        named.append(getattr(src, name).select(F.inline(ids)).where("id is not null"))
    shows = src.live_shows.select(F.lit("show").alias("kind"), F.col("show_id").alias("id"))
    users = src.user_milestones.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    return reduce(DataFrame.unionByName, named).distinct().join(shows.unionByName(users), ["kind", "id"], "left_anti")


def orphan_rows(table: DataFrame, name: str, unknown: DataFrame) -> DataFrame:
    """The rows of a raw table that name an unknown show or user, each as often as it is there."""
    rows, marks = table, []
    for c, kind in id_columns(name).items():
        mark = f"_unknown_{c}"
        rows = rows.join(unknown.where(F.col("kind") == kind).select(F.col("id").alias(c), F.lit(True).alias(mark)), c, "left")
        marks.append(F.col(mark).isNotNull())
    return rows.where(reduce(lambda a, b: a | b, marks)).select(*table.columns)


def raw_table_audit(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per raw table its rows, those that repeat another one in all columns, and its
    orphans, which name a show or user that is not known; a null names nobody.

    Orphans are stored whole as ``orphans_<table>`` below the store root, in place of
    those of the last run; the raw tables stay as they are.  Unknown ids are stored
    first.  They are few in a sound delivery, and Spark then sees from the size of
    their files that it can send them to the rows; if they are many, it joins by
    shuffling instead."""
    src = Sources(spark, root)
    store = TableStore(spark, run_folder(spark, "raw_table_audit", root, store_root))
    unknown = store.replace(unknown_ids(src), "unknown_ids", partition_by=["kind"])
    counts = []
    for name in SCHEMAS:
        table = getattr(src, name)
        orphans = store.replace(orphan_rows(table, name, unknown), f"orphans_{name}")
        copies = table.groupBy(*table.columns).agg(F.count("*").alias("n"))
        total = copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"), F.lit(0).cast("long").alias("orphan_rows"))
        apart = orphans.agg(F.lit(0).cast("long").alias("total_rows"), F.lit(0).cast("long").alias("repeated_rows"), F.count("*").alias("orphan_rows"))
        counts += [part.select(F.lit(name).alias("table_name"), "*") for part in (total, apart)]
    measures = ["total_rows", "repeated_rows", "orphan_rows"]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*[F.sum(m).alias(m) for m in measures])
