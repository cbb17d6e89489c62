"""Show-by-viewer affinity facts, weekly and monthly.

A fact row is one (show, viewer, engagement label, host segment) with the
show's attributes, three flags (follower, giveaway show, ordered), the visit
rank of the viewer with the host and the orders attributed to the pair.

Plan, chosen so the largest table (views) is shuffled as few times as
possible and hot keys are split:

1. Views are reduced to one row per (show, viewer) with two engagement flags
   (map-side partial aggregation first).
2. Orders are reduced to one row per (show, buyer) and joined to those pairs;
   both sides are hash partitioned on the same two keys, so the join adds no
   exchange.
3. Shows are enriched on their own (stats, giveaway flag, segment in force)
   -- all keyed by show id -- and joined to the pairs with an inner join that
   adaptive execution may split for a hot show; shows without views come out of
   the first step as rows without a viewer.
4. The visit-rank window sorts the rows by viewer and host.  The follower join
   comes after it and names these keys in the same order, so it adds neither an
   exchange nor a sort of the rows, which are wide by now.

Rows of the same (show, viewer) that differ in engagement, and overlapping
segments with different labels, are separate fact rows; each carries the
pair's full order totals, and each counts in later ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params, ts_lit
from hostlens.functions.columns import cents_to_money, month_label, present_flag, silent_flag, week_label
from hostlens.operators.orders import attribute_orders, orders_per_show_buyer
from hostlens.operators.segments import period_start, segments_in_force
from hostlens.operators.visits import explode_engagement, of_shows, rank_visits, view_engagement
from hostlens.sources.tables import Sources

WEEKLY_COLUMNS = [
    "start_at", "show_start_week", "show_id", "creator_id", "origin_domain", "title", "type",
    "is_silent_show", "unique_viewers", "viewer_id", "is_engaged_viewer", "is_a_follower",
    "is_giveaway_show", "is_ordered", "host_segment", "no_of_shows_viewed", "total_orders",
    "total_order_items", "total_order_gmv",
]

MONTHLY_COLUMNS = [
    "start_at", "show_start_month", "show_id", "creator_id", "origin_domain", "title", "type",
    "is_silent_show", "unique_viewers", "viewer_id", "is_engaged_viewer", "is_a_follower",
    "is_giveaway_show", "is_ordered", "host_segment", "no_of_shows_viewed", "total_orders",
    "total_order_items", "total_order_number_items_giveaway", "total_order_gmv",
]


def giveaway_shows(giveaways: DataFrame) -> DataFrame:
    """The set of shows that held a giveaway, as ``(show_id, _giveaway)``."""
    return (
        giveaways.where(F.col("show_id").isNotNull())
        .select("show_id")
        .distinct()
        .withColumn("_giveaway", F.lit(True))
    )


def follower_pairs(follows: DataFrame) -> DataFrame:
    """Distinct (host, follower) pairs over every quarter of the history."""
    return (
        follows.where(F.col("follower_id").isNotNull())
        .select(F.col("follower_id").alias("viewer_id"), F.col("host_id").alias("creator_id"))
        .distinct()
        .withColumn("_follows", F.lit(True))
    )


def trailing_shows(src: Sources, p: Params) -> DataFrame:
    """Shows that started in the trailing complete months."""
    start = F.col("start_at")
    return src.live_shows.where((start >= ts_lit(p.window_start)) & (start < ts_lit(p.window_end)))


def enriched_shows(src: Sources, p: Params, grain: str) -> DataFrame:
    """One row per (show, segment in force at the period start) with the
    show's attributes and giveaway flag.  The monthly grain keeps only the
    trailing complete months."""
    shows = src.live_shows
    if grain == "month":
        shows = trailing_shows(src, p)
        label = month_label("start_at").alias("show_start_month")
    else:
        label = week_label("start_at").alias("show_start_week")
    segs = segments_in_force(
        shows, ["show_id"], "creator_id", period_start(F.col("start_at"), grain),
        src.user_segments, grain, p.as_of, edge="start",
    )
    stats = src.show_stats.select("show_id", "unique_viewers")
    return (
        shows.join(stats, "show_id", "left")
        .join(giveaway_shows(src.giveaways), "show_id", "left")
        .join(segs, "show_id", "inner")
        .select(
            "start_at", label, "show_id", "creator_id", "origin_domain", "title", "type",
            silent_flag().alias("is_silent_show"), "unique_viewers",
            present_flag("_giveaway").alias("is_giveaway_show"), "host_segment",
        )
    )


def unranked_rows(shows: DataFrame, pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """What the visit rank needs of the fact's rows, from enriched ``shows``, the (show,
    viewer) ``pairs`` of :func:`view_engagement` and the ``orders`` to attribute."""
    return explode_engagement(attribute_orders(pairs, orders_per_show_buyer(orders)).join(shows, "show_id"))


def finished_rows(src: Sources, rows: DataFrame) -> DataFrame:
    """:func:`unranked_rows`, ranked or not, with sales in dollars and ``is_a_follower``:
    whether the viewer ever followed the host."""
    rows = rows.join(follower_pairs(src.host_follows), ["viewer_id", "creator_id"], "left")
    rows = rows.withColumn("is_a_follower", present_flag("_follows")).withColumn("total_order_gmv", cents_to_money(F.col("_gmv_cents")))
    return rows.drop("_follows", "_gmv_cents")


def affinity_fact(src: Sources, p: Params = DEFAULTS, grain: str = "week", hosts: DataFrame | None = None) -> DataFrame:
    """The weekly (``grain="week"``) or monthly (``grain="month"``) fact.

    Weekly: every show, started or not; a show without views keeps one row
    with a NULL viewer; the rank orders by start week (NULL last).
    Monthly: shows of the trailing complete months with known viewers only;
    the rank orders by start time within that window.

    ``hosts``, one row per ``creator_id``, adds its other columns, NULL for hosts it
    lacks.  They join the shows, so that the views need not move for them.
    """
    shows, more = enriched_shows(src, p, grain), []
    if hosts is not None:
        shows, more = shows.join(hosts, "creator_id", "left"), [c for c in hosts.columns if c != "creator_id"]
    if grain == "month":
        wanted = trailing_shows(src, p)
        views = of_shows(src.show_views.where(F.col("viewer_id").isNotNull()), wanted)
        rows = unranked_rows(shows, view_engagement(views, p.engaged_minutes), of_shows(src.show_orders, wanted))
        return finished_rows(src, rank_visits(rows, "start_at")).select(*MONTHLY_COLUMNS, *more)
    pairs = view_engagement(src.show_views, p.engaged_minutes, src.live_shows)
    rows = rank_visits(unranked_rows(shows, pairs, src.show_orders), "show_start_week")
    return finished_rows(src, rows).select(*WEEKLY_COLUMNS, *more)


def weekly_affinity_fact(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    return affinity_fact(src, p, "week")


def monthly_affinity_fact(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    return affinity_fact(src, p, "month")
