"""Host activity over time: who keeps running live shows, and whether
giveaway entrants come back to buy.

Per calendar month: hosts who ran at least one started live (non-silent)
show, and how many of them had also run one in the month before (returning)
or had not (new, or back after a gap).  A host's shows are first reduced to
one row per active month, so a host with thousands of shows costs one row a
month; the previous month is an equi-join on (host, month) against the same
rows shifted by one month, not a window over a host's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params, date_lit
from hostlens.functions.columns import silent_test, week_start
from hostlens.operators.orders import distinct_orders
from hostlens.plans.parts import host_segment_at_period_start
from hostlens.sources.tables import Sources


def host_activity_retention(shows: DataFrame) -> DataFrame:
    """show_month (yyyy-MM), active_hosts, returning_hosts, new_or_back_hosts."""
    active = (
        shows.where(F.col("start_at").isNotNull() & ~silent_test())
        .select("creator_id", F.trunc(F.to_date("start_at"), "month").alias("_month"))
        .distinct()
    )
    previous = active.select("creator_id", F.add_months("_month", 1).alias("_month"), F.lit(True).alias("_before"))
    before = F.col("_before").isNotNull()
    return (
        active.join(previous, ["creator_id", "_month"], "left")
        .groupBy("_month")
        .agg(
            F.count(F.lit(1)).alias("active_hosts"),
            F.count(F.when(before, F.lit(1))).alias("returning_hosts"),
            F.count(F.when(~before, F.lit(1))).alias("new_or_back_hosts"),
        )
        .select(F.date_format("_month", "yyyy-MM").alias("show_month"), "active_hosts", "returning_hosts",
                "new_or_back_hosts")
        .orderBy("show_month")
    )


def giveaway_conversion(src_views: DataFrame, shows: DataFrame, orders: DataFrame, weeks_after: int = 4) -> DataFrame:
    """Per host and show week: viewers who entered a giveaway in the host's
    shows that week, and how many of them paid for an order (positive sales)
    in the host's shows of that week or the ``weeks_after`` weeks after.

    Entrants and paying buyers are first reduced to one row per (host,
    viewer, week); the conversion test is an equi-join on (host, viewer)
    with a week-range condition, so a hot host spreads over its viewers.

    Columns: creator_id, show_start_week (yyyy-MM-dd), giveaway_entrants,
    converted_entrants.
    """
    started = shows.where(F.col("start_at").isNotNull()).select(
        "show_id", "creator_id", week_start("start_at").alias("_week")
    )
    entrants = (
        src_views.where(F.col("viewer_id").isNotNull() & (F.col("show_giveaways_entered_clicks") > 0))
        .select("show_id", "viewer_id")
        .join(started, "show_id", "inner")
        .select("creator_id", "viewer_id", "_week")
        .distinct()
    )
    buys = (
        distinct_orders(orders)
        .where(F.col("order_gmv_usd") > 0)
        .select("show_id", F.col("buyer_id").alias("viewer_id"))
        .join(started, "show_id", "inner")
        .select("creator_id", "viewer_id", F.col("_week").alias("_buy_week"))
        .distinct()
    )
    later = (F.col("_buy_week") >= F.col("_week")) & (F.col("_buy_week") <= F.date_add("_week", 7 * weeks_after))
    converted = entrants.join(buys, ["creator_id", "viewer_id"], "inner").where(later).select(
        "creator_id", "viewer_id", "_week"
    ).distinct().withColumn("_converted", F.lit(True))
    return (
        entrants.join(converted, ["creator_id", "viewer_id", "_week"], "left")
        .groupBy("creator_id", "_week")
        .agg(
            F.count(F.lit(1)).alias("giveaway_entrants"),
            F.count(F.when(F.col("_converted"), F.lit(1))).alias("converted_entrants"),
        )
        .select("creator_id", F.col("_week").cast("string").alias("show_start_week"), "giveaway_entrants",
                "converted_entrants")
    )


def host_churn_by_segment(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Per month and host segment, hosts who ran live shows and how many of them ran
    none in the next month, for all months whose next one is complete.

    A host counts under each segment label in force at the month's start."""
    live = src.live_shows.where(F.col("start_at").isNotNull() & ~silent_test()).select("show_id", "creator_id", F.trunc("start_at", "month").alias("_month"))
    active = live.select("creator_id", "_month").distinct()
    again = active.select("creator_id", F.add_months("_month", -1).alias("_month"), F.lit(1).alias("_again"))
    labels = host_segment_at_period_start(src, p, "month").join(live.select("show_id", "_month"), "show_id").select("creator_id", "_month", "host_segment").distinct()
    rows = labels.where(F.add_months("_month", 2) <= date_lit(p.window_end)).join(again, ["creator_id", "_month"], "left")
    counts = rows.groupBy("_month", "host_segment").agg(F.count("*").alias("active_hosts"), (F.count("*") - F.count("_again")).alias("churned_hosts"))
    return counts.select(F.date_format("_month", "yyyy-MM").alias("show_start_month"), "host_segment", "active_hosts", "churned_hosts")
