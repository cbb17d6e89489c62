"""Audience and sales checks around the affinity facts.

* viewer_count_reconciliation -- the source's stored unique-viewer counter
  against the distinct viewers of the view rows, per show;
* order_attribution_gap -- per show, orders that attribute to a view of their
  buyer and orders that do not (the sales the affinity facts cannot see);
* viewer_retention_cohorts -- per host and first-visit week, how many of those
  new viewers come back 0-12 weeks later;
* follower_buyer_summary -- per host and month, viewers, followers, buyers and
  follower buyers;
* approximate audiences -- HyperLogLog distinct counts where an exact count
  is not required, for speed at scale.

Every distinct count is either reduced per entity first (one row per entity
and group, then counted) or approximated; nothing gathers a group's members
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params
from hostlens.functions.columns import MONEY, REPEAT_LABELS, bucket, cents_to_money, engaged_test, week_start, zero
from hostlens.operators.orders import distinct_orders
from hostlens.operators.subtotals import subtotal_cube
from hostlens.plans.weekly import since
from hostlens.sources.tables import Sources

# Relative standard deviation of the approximate distinct counts.  0.01 keeps
# the worst case of thousands of groups well inside a 5% error.
APPROX_RSD = 0.01
# The same for mergeable sketches: 2^14 registers, a deviation of 0.8%.
SKETCH_LOG_SIZE = 14


def viewer_count_reconciliation(src: Sources) -> DataFrame:
    """Per show: stored counter, observed distinct viewers and their status."""
    observed = (
        src.show_views.where(F.col("viewer_id").isNotNull())
        .select("show_id", "viewer_id")
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("_observed"))
    )
    stats = src.show_stats.select("show_id", F.col("unique_viewers").alias("reported_viewers"))
    rows = src.live_shows.select("show_id").join(stats, "show_id", "left").join(observed, "show_id", "left")
    diff = F.col("reported_viewers") - F.col("observed_viewers")
    return rows.select("show_id", "reported_viewers", zero("_observed").alias("observed_viewers")).select(
        "show_id", "reported_viewers", "observed_viewers",
        diff.alias("difference"),
        F.when(F.col("reported_viewers").isNull(), F.lit("missing"))
        .when(diff == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def order_attribution_gap(src: Sources) -> DataFrame:
    """Per show with orders: orders (and sales) whose buyer viewed the show,
    and the rest."""
    viewed = (
        src.show_views.where(F.col("viewer_id").isNotNull())
        .select("show_id", F.col("viewer_id").alias("buyer_id"))
        .distinct()
        .withColumn("_viewed", F.lit(True))
    )
    orders = distinct_orders(src.show_orders).join(viewed, ["show_id", "buyer_id"], "left")
    hit = F.coalesce(F.col("_viewed"), F.lit(False))
    cents = zero("order_gmv_usd")
    return orders.groupBy("show_id").agg(
        F.count(F.when(hit, F.col("order_id"))).alias("attributed_orders"),
        F.count(F.when(~hit, F.col("order_id"))).alias("unattributed_orders"),
        cents_to_money(F.sum(F.when(hit, cents).otherwise(F.lit(0)))).alias("attributed_gmv"),
        cents_to_money(F.sum(F.when(~hit, cents).otherwise(F.lit(0)))).alias("unattributed_gmv"),
    )


def viewer_retention_cohorts(src: Sources, max_weeks: int = 12) -> DataFrame:
    """Returning viewers per (host, first-visit week, weeks after).

    Visits are reduced to distinct (host, viewer, week) rows; the cohort week
    is a per-pair window minimum, and the final count is a plain count.
    """
    shows = src.live_shows.where(F.col("start_at").isNotNull()).select(
        "show_id", "creator_id", week_start("start_at").alias("_week")
    )
    visits = (
        src.show_views.where(F.col("viewer_id").isNotNull())
        .select("show_id", "viewer_id")
        .join(shows, "show_id", "inner")
        .select("creator_id", "viewer_id", "_week")
        .distinct()
    )
    cohort = F.min("_week").over(Window.partitionBy("creator_id", "viewer_id"))
    rows = visits.withColumn("_cohort", cohort).withColumn(
        "weeks_after", (F.datediff("_week", "_cohort") / 7).cast("int")
    )
    return (
        rows.where(F.col("weeks_after") <= max_weeks)
        .groupBy("creator_id", F.col("_cohort").cast("string").alias("cohort_week"), "weeks_after")
        .agg(F.count(F.lit(1)).alias("returning_viewers"))
    )


def follower_buyer_summary(monthly_fact: DataFrame) -> DataFrame:
    """Per host and month: viewers, viewers following the host, buyers among
    viewers, buyers who follow, and the sales of follower buyers."""
    follower = F.col("is_a_follower") == F.lit("Yes")
    buyer = F.col("is_ordered") == F.lit("yes")
    per_viewer = monthly_fact.groupBy("creator_id", "show_start_month", "viewer_id").agg(
        F.max(follower).alias("_follower"),
        F.max(buyer).alias("_buyer"),
        F.sum(F.when(follower & buyer, F.col("total_order_gmv"))).alias("_gmv"),
    )
    known = F.col("viewer_id").isNotNull()
    return per_viewer.groupBy("creator_id", "show_start_month").agg(
        F.count("viewer_id").alias("viewers"),
        F.count(F.when(known & F.col("_follower"), F.lit(1))).alias("follower_viewers"),
        F.count(F.when(known & F.col("_buyer"), F.lit(1))).alias("buyers"),
        F.count(F.when(known & F.col("_follower") & F.col("_buyer"), F.lit(1))).alias("follower_buyers"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).cast(MONEY).alias("order_gmv"),
    )


def approx_host_audience(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Approximate lifetime distinct viewers and engaged viewers per host.

    HyperLogLog sketches are merged map-side, so the heaviest host costs one
    fixed-size sketch per task instead of a shuffle of all its viewers.
    """
    v = F.col("viewer_id")
    return (
        src.show_views.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.approx_count_distinct(v, APPROX_RSD).alias("viewers"),
            F.approx_count_distinct(F.when(engaged_test(p.engaged_minutes), v), APPROX_RSD).alias("engaged_viewers"),
        )
    )


def approx_weekly_engagement_cube(fact: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The weekly engagement cube with approximate distinct counts and exact
    sums.

    The fact is read into one set of sketches per finest group; every subtotal
    then merges these sketches, so fact rows are neither copied per subset nor
    shuffled."""
    rows = since(fact, p).withColumn("repeat_host_viewer_bucket", bucket("no_of_shows_viewed", REPEAT_LABELS))
    engaged = F.col("is_engaged_viewer") == F.lit("Yes")
    ordered = F.col("is_ordered") == F.lit("yes")
    v, s = F.col("viewer_id"), F.col("show_id")
    pair = F.when(v.isNotNull() & s.isNotNull(), F.xxhash64(v, s))
    counted = {
        "total_shows": s,
        "total_hosts": F.col("creator_id"),
        "total_unique_viewers": v,
        "total_show_viewers": pair,
        "total_engaged_unique_viewers": F.when(engaged, v),
        "total_engaged_show_viewers": F.when(engaged, pair),
        "total_unique_buyers": F.when(ordered, v),
        "total_show_buyers": F.when(ordered, pair),
    }
    summed = ["total_orders", "total_order_items", "total_order_gmv"]
    fixed = ["show_start_week", "origin_domain", "is_silent_show"]
    rolled = ["is_engaged_viewer", "is_giveaway_show", "repeat_host_viewer_bucket"]
    finest = rows.groupBy(*fixed, *rolled).agg(
        *[F.hll_sketch_agg(c, F.lit(SKETCH_LOG_SIZE)).alias(name) for name, c in counted.items()],
        *[F.sum(zero(name)).alias(name) for name in summed],
    )
    measures = [
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in counted],
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_order_items").alias("total_order_items"),
        F.sum("total_order_gmv").cast(MONEY).alias("total_order_gmv"),
    ]
    order = [F.col("show_start_week").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in fixed[1:] + rolled]
    return subtotal_cube(finest, fixed, rolled, measures, order)
