"""Building blocks of the facts, each usable as a query of its own.

Flags, period labels, visit ranks, segment lookups and order rollups are the
pieces the three jobs compose.  Exposing them separately lets an analyst check
one rule (say, which titles count as silent) against the raw tables without
running a whole job, and the tests pin each rule down on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params, ts_lit
from hostlens.functions.columns import (
    DEPTH_LABELS, bucket, cents_to_money, day_of_week, engaged_flag, month_label, present_flag,
    silent_flag, week_label,
)
from hostlens.operators.orders import orders_per_show_buyer, show_sales_rollup as _rollup
from hostlens.operators.segments import period_start, segments_in_force
from hostlens.operators.visits import rank_visits
from hostlens.plans.affinity import follower_pairs
from hostlens.sources.tables import Sources


def show_silent_flags(src: Sources) -> DataFrame:
    """Each show with its silent flag from type and title."""
    return src.live_shows.select("show_id", silent_flag().alias("is_silent_show"))


def view_engagement_flags(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Each view row (copies included) with its engaged flag."""
    return src.show_views.select("show_id", "viewer_id", "host_id", engaged_flag(p.engaged_minutes).alias("is_engaged_viewer"))


def show_period_labels(src: Sources) -> DataFrame:
    """Each show's Sunday-based start week, start month and day of week."""
    return src.live_shows.select(
        "show_id", "start_at",
        week_label("start_at").alias("show_start_week"),
        month_label("start_at").alias("show_start_month"),
        day_of_week("start_at").alias("day_of_week"),
    )


def _viewed_pairs(src: Sources) -> DataFrame:
    """Distinct (show, viewer) pairs with a known viewer and a known show."""
    pairs = src.show_views.where(F.col("viewer_id").isNotNull()).select("show_id", "viewer_id").distinct()
    shows = src.live_shows.select("show_id", "creator_id", "start_at")
    return pairs.join(shows, "show_id", "inner")


def visit_rank_by_time(src: Sources) -> DataFrame:
    """Rank of each viewed show within its (viewer, host) pair by start time."""
    ranked = rank_visits(_viewed_pairs(src), "start_at")
    return ranked.select("show_id", "viewer_id", "creator_id", "start_at", "no_of_shows_viewed")


def visit_rank_by_week(src: Sources) -> DataFrame:
    """Rank of each viewed show within its (viewer, host) pair by start week."""
    rows = _viewed_pairs(src).withColumn("show_start_week", week_label("start_at"))
    ranked = rank_visits(rows, "show_start_week")
    return ranked.select("show_id", "viewer_id", "creator_id", "show_start_week", "no_of_shows_viewed")


def visit_depth_buckets(src: Sources) -> DataFrame:
    """Each (host, viewer) pair's highest visit rank and its bucket."""
    depth = visit_rank_by_time(src).groupBy("creator_id", "viewer_id").agg(
        F.max("no_of_shows_viewed").alias("max_rank")
    )
    return depth.withColumn("visit_bucket", bucket("max_rank", DEPTH_LABELS))


def trailing_month_shows(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Shows of the ``months`` complete calendar months before ``as_of``."""
    return src.live_shows.where(
        (F.col("start_at") >= ts_lit(p.window_start)) & (F.col("start_at") < ts_lit(p.window_end))
    ).select("show_id", "creator_id", "start_at", month_label("start_at").alias("show_start_month"))


def host_segment_at_period_start(src: Sources, p: Params = DEFAULTS, grain: str = "week") -> DataFrame:
    """For each show, the host's segment(s) in force at the start of its
    week or month; the default segment when none is."""
    label = ("show_start_week", week_label("start_at")) if grain == "week" else ("show_start_month", month_label("start_at"))
    shows = src.live_shows.select("show_id", "creator_id", "start_at", label[1].alias(label[0]))
    return segments_in_force(
        shows, ["show_id", "creator_id", label[0]], "creator_id", period_start(F.col("start_at"), grain),
        src.user_segments, grain, p.as_of, edge="start",
    )


def viewer_follow_flags(src: Sources) -> DataFrame:
    """Each viewed (show, viewer) pair marked by whether the viewer ever
    followed the show's host, in any quarter."""
    return (
        _viewed_pairs(src)
        .join(follower_pairs(src.host_follows), ["viewer_id", "creator_id"], "left")
        .select("show_id", "viewer_id", "creator_id", present_flag("_follows").alias("is_a_follower"))
    )


def show_giveaway_flags(src: Sources) -> DataFrame:
    """Each show marked by whether it held a giveaway, with the number of
    distinct giveaways."""
    counts = (
        src.giveaways.where(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count_distinct("giveaway_id").alias("_n"))
    )
    return src.live_shows.select("show_id").join(counts, "show_id", "left").select(
        "show_id",
        present_flag("_n").alias("is_giveaway_show"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("giveaway_count"),
    )


def viewer_show_orders(src: Sources) -> DataFrame:
    """Orders per (show, buyer), and whether the buyer viewed that show --
    only viewed pairs attribute to views in the facts."""
    viewed = (
        src.show_views.where(F.col("viewer_id").isNotNull())
        .select("show_id", F.col("viewer_id").alias("buyer_id"))
        .distinct()
        .withColumn("_viewed", F.lit(True))
    )
    return orders_per_show_buyer(src.show_orders).join(viewed, ["show_id", "buyer_id"], "left").select(
        "show_id", "buyer_id", "total_orders", "total_order_items", "total_order_number_items_giveaway",
        cents_to_money(F.col("_gmv_cents")).alias("total_order_gmv"),
        F.coalesce(F.col("_viewed"), F.lit(False)).alias("viewed"),
    )


def show_sales_rollup(src: Sources) -> DataFrame:
    """Per show: auctions and order totals, each aggregated apart."""
    return _rollup(src.live_shows, src.auctions, src.show_orders).select(
        "show_id", "creator_id", "auction_count", "total_orders", "total_order_items",
        "total_nz_order_items", cents_to_money(F.col("_gmv_cents")).alias("total_order_gmv"),
    )


def order_values(src: Sources) -> DataFrame:
    """Each distinct order with its sales in dollars and non-giveaway items."""
    orders = src.show_orders.select(
        "order_id", "show_id", "buyer_id", "order_number_items", "order_number_items_giveaway", "order_gmv_usd"
    ).distinct()
    gifts = F.col("order_number_items_giveaway")
    return orders.select(
        "order_id", "show_id", "buyer_id",
        cents_to_money(F.col("order_gmv_usd")).alias("order_gmv"),
        (F.col("order_number_items") - gifts).alias("nz_order_items"),
        (gifts > 0).alias("is_giveaway_order"),
    )
