"""Incremental maintenance of stored tables.

* :func:`upsert_orders` applies order batches to a stored orders table keyed
  by order id: a new id is inserted, a known one replaced, and applying a
  batch twice changes nothing.
* :func:`build_weekly_fact` stores the weekly fact once, and
  :func:`refresh_weekly_fact` brings it up to date with newly arrived view
  and order rows without rebuilding it.

The refresh starts from the stored rows and not from the history of views.  A
stored row says whether its viewer was engaged in the show, so new view rows are
added to what is known of their show and viewer; old ones are read only where
they name no viewer, to tell a show without views from one with nameless ones.
Orders may arrive twice, so those of the same show and buyer are counted anew.
A visit rank runs over the shows that one viewer saw of one host: the ranks of
those pairs are computed from their stored and new rows together, and only rows
that come out different replace the stored ones.  The stored fact is bucketed by
host, and buckets without such a row keep their files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params
from hostlens.operators.merge import read_bucketed, replace_keys, table_exists, write_bucketed
from hostlens.operators.visits import of_shows, rank_visits, view_engagement
from hostlens.plans.affinity import WEEKLY_COLUMNS, affinity_fact, enriched_shows, finished_rows, unranked_rows
from hostlens.sources.store import default_store_root, stored
from hostlens.sources.tables import SCHEMAS, Sources

FACT_BUCKETS = 64
FACT_KEY = ["show_id", "viewer_id", "is_engaged_viewer", "host_segment", "creator_id"]


def order_month() -> Column:
    """The stored orders are laid out by creation month (yyyyMM).  Repeated
    rows of an order are copies, so an order never changes month, and a batch
    of recent orders rewrites only the months it carries."""
    return F.year("created_at") * 100 + F.month("created_at")


def run_folder(spark: SparkSession, job: str, root: str, store_root: str | None = None) -> str:
    """A store folder for one job over one source folder."""
    base = (store_root or default_store_root(spark)).rstrip("/")
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{base}/{job}/{tag}"


# ---------------------------------------------------------------- orders


def apply_order_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert one batch of orders into the table at ``path``, creating the
    table on the first batch."""
    rows = batch.select(*SCHEMAS["show_orders"].fieldNames()).dropDuplicates(["order_id"])
    if not table_exists(spark, path):
        write_bucketed(rows, path, order_month(), buckets=0)
        return
    replace_keys(spark, path, rows, rows, ["order_id"], order_month(), buckets=0)


def upsert_orders(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Apply ``batches`` in order to the stored orders table at ``path`` and
    return the stored rows: one per order id, from the latest batch that
    carried it."""
    for batch in batches:
        apply_order_batch(spark, path, batch)
    return read_bucketed(spark, path, SCHEMAS["show_orders"])


# ---------------------------------------------------------------- weekly fact


def touched_visits(src: Sources, new_views: DataFrame, new_orders: DataFrame) -> DataFrame:
    """``show_id``, ``viewer_id`` and ``creator_id`` of what new rows speak of.  A new
    view also touches its show's row without a viewer, which says that nobody came."""
    viewers = F.array(F.col("viewer_id"), F.lit(None).cast("bigint"))
    seen = new_views.select("show_id", F.explode(viewers).alias("viewer_id"))
    bought = new_orders.where("show_id is not null and buyer_id is not null").select("show_id", F.col("buyer_id").alias("viewer_id"))
    return seen.union(bought).distinct().join(src.live_shows.select("show_id", "creator_id"), "show_id")


def _matching(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """A semi or anti join on ``columns`` in which nulls are equal."""
    named = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns]).distinct()
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns], how)


def changed_rows(src: Sources, fact: DataFrame, new_views: DataFrame, new_orders: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The rows by which the weekly fact differs from the stored ``fact`` once new rows have
    arrived, with ``_change``: 1 for a row to add, -1 for one to remove."""
    touched = stored(touched_visits(src, new_views, new_orders))
    held = stored(_matching(fact, touched, ["viewer_id", "creator_id"], "left_semi"))

    label = lambda text: F.max(F.col("is_engaged_viewer") == text)
    known = _matching(held.where("viewer_id is not null"), touched, ["show_id", "viewer_id"], "left_semi")
    known = known.groupBy("show_id", "viewer_id").agg(label("Yes").alias("_any_engaged"), label("No").alias("_any_idle"))
    nameless = of_shows(src.show_views.where("viewer_id is null"), touched.where("viewer_id is null"))
    new = view_engagement(new_views.where("viewer_id is not null").unionByName(nameless), p.engaged_minutes)
    pairs = known.unionByName(new).groupBy("show_id", "viewer_id").agg(*[F.max(c).alias(c) for c in ("_any_engaged", "_any_idle")])

    orders = src.show_orders.join(touched.select("show_id", F.col("viewer_id").alias("buyer_id")), ["show_id", "buyer_id"], "left_semi")
    shows = enriched_shows(src.replace(live_shows=of_shows(src.live_shows, touched)), p, "week")
    again = finished_rows(src, unranked_rows(shows, pairs, orders))
    rest = _matching(held, touched, ["show_id", "viewer_id"], "left_anti")
    columns = [c for c in WEEKLY_COLUMNS if c != "no_of_shows_viewed"]
    ranked = rank_visits(again.select(*columns).unionByName(rest.select(*columns)), "show_start_week").select(*WEEKLY_COLUMNS)
    both = ranked.withColumn("_change", F.lit(1)).unionByName(held.withColumn("_change", F.lit(-1)))
    return both.groupBy(*WEEKLY_COLUMNS).agg(F.sum("_change").alias("_change")).where("_change <> 0")


def refresh_weekly_fact(
    spark: SparkSession, path: str, src: Sources, new_views: DataFrame, new_orders: DataFrame, p: Params = DEFAULTS, buckets: int = FACT_BUCKETS
) -> None:
    """Merge the effect of new view and order rows into the stored fact.

    ``src`` holds the full inputs (old and new rows).  Its other tables must be
    those that the fact was built from; rebuild the fact when they change."""
    changed = stored(changed_rows(src, stored_weekly_fact(spark, path, src, p), new_views, new_orders, p))
    replace_keys(spark, path, changed.where("_change > 0").drop("_change"), changed, FACT_KEY, ["creator_id"], buckets)


def build_weekly_fact(spark: SparkSession, path: str, src: Sources, p: Params = DEFAULTS, buckets: int = FACT_BUCKETS) -> DataFrame:
    """Store the weekly fact of ``src`` in full at ``path``, in ``buckets`` by host.

    A refresh rewrites a bucket whole, so a large table wants many: about as many
    as make a bucket one file of a few hundred megabytes."""
    fact = affinity_fact(src, p, "week")
    write_bucketed(fact, path, ["creator_id"], buckets)
    return read_bucketed(spark, path, fact.schema)


def stored_weekly_fact(spark: SparkSession, path: str, src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """The stored weekly fact at ``path`` with its declared columns."""
    return read_bucketed(spark, path, affinity_fact(src, p, "week").schema)
