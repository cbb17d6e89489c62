"""Host shortlist: which hosts hold a large loyal audience, and how did they do?

From shows, views, orders, auctions, segments and users this builds, per host,
the lifetime audience of eligible live shows (how many viewers came back more
than 5 or 20 times), lifetime sales, and the audience, sales and buyers of one
report month; then the scorecard and four shortlist reports.

Eligible show: started, in the report domain, not silent, and run by a host
with a live activation time.  Every builder is a pure function from the
source bundle (and earlier results) to a DataFrame; nothing is collected to
the driver.  Host-level tables are small and keyed by ``creator_id``, so the
scorecard's five joins share one partitioning of that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params, date_lit, ts_lit
from hostlens.functions.columns import activity_bucket, cents_to_money, silent_flag, silent_test, week_label, zero
from hostlens.operators.orders import distinct_orders, show_auction_counts, show_sales_rollup
from hostlens.operators.segments import segments_in_force
from hostlens.operators.visits import explode_engagement, of_shows, rank_visits, view_engagement
from hostlens.sources.tables import Sources

VISIT_COLUMNS = [
    "start_at", "show_start_week", "show_id", "creator_id", "live_show_host_activated_at",
    "show_host_activated_at", "origin_domain", "title", "type", "is_silent_show",
    "unique_viewers", "viewer_id", "show_viewer_activated_at", "is_engaged_viewer",
    "no_of_shows_viewed",
]

SCORECARD_COLUMNS = [
    "creator_id", "username", "live_show_host_activated_date", "recent_live_show_start_date",
    "host_segment_as_of_period_end", "total_lifetime_unique_viewers", "new_viewer_to_the_host",
    "viewer_viewed_5th_plus_show_of_the_host", "viewer_viewed_20th_plus_show_of_the_host",
    "total_lifetime_shows", "total_lifetime_live_shows", "total_lifetime_live_auctions",
    "total_lifetime_order_items", "total_lifetime_nz_gmv_order_items", "total_lifetime_order_gmv",
    "unique_viewer", "new_viewer", "engaged_viewer", "total_shows", "total_live_shows",
    "total_live_auctions", "total_order_items", "total_nz_order_items", "total_nz_buyer",
    "total_order_gmv",
]


def _in_month(p: Params):
    return (F.col("start_at") >= ts_lit(p.month_start)) & (F.col("start_at") < ts_lit(p.month_end))


def eligible_shows(src: Sources, p: Params = DEFAULTS, month_only: bool = False) -> DataFrame:
    """Started, non-silent shows of the domain whose host has a live activation.

    One row per show with the host's milestones and the show's stored viewer
    counter.  The date and domain filters reach the Parquet scan.
    """
    shows = src.live_shows.where(
        F.col("start_at").isNotNull()
        & (F.col("origin_domain") == F.lit(p.domain))
        & ~silent_test()
    )
    if month_only:
        shows = shows.where(_in_month(p))
    hosts = src.user_milestones.where(F.col("live_show_host_activated_at").isNotNull()).select(
        F.col("user_id").alias("creator_id"),
        "live_show_host_activated_at",
        "show_host_activated_at",
        F.col("show_viewer_activated_at").alias("_host_viewer_activated_at"),
    )
    stats = src.show_stats.select("show_id", "unique_viewers")
    return (
        shows.join(hosts, "creator_id", "inner")
        .join(stats, "show_id", "left")
        .select(
            "start_at",
            week_label("start_at").alias("show_start_week"),
            "show_id", "creator_id", "live_show_host_activated_at", "show_host_activated_at",
            "origin_domain", "title", "type",
            silent_flag().alias("is_silent_show"),
            "unique_viewers", "_host_viewer_activated_at",
        )
    )


def live_visits(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Distinct show-viewer rows of eligible shows with the lifetime visit rank.

    ``show_viewer_activated_at`` is the host's own viewer activation.  A pair
    whose view rows differ in engagement keeps one row per label, and both
    rows count in later ranks.
    """
    shows = eligible_shows(src, p)
    pairs = view_engagement(src.show_views, p.engaged_minutes, src.live_shows)
    rows = explode_engagement(pairs.join(shows, "show_id"))
    rows = rows.withColumn("show_viewer_activated_at", F.col("_host_viewer_activated_at"))
    return rank_visits(rows, "start_at").select(*VISIT_COLUMNS)


def period_live_visits(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """:func:`live_visits` for shows starting in the report month, ranked
    within the month, with each viewer's own activation time."""
    shows = eligible_shows(src, p, month_only=True)
    wanted = src.live_shows.where(_in_month(p))
    pairs = view_engagement(of_shows(src.show_views, wanted), p.engaged_minutes, wanted)
    rows = explode_engagement(pairs.join(shows, "show_id"))
    viewers = src.user_milestones.select(
        F.col("user_id").alias("viewer_id"), F.col("show_viewer_activated_at")
    )
    # Rows without a viewer match no activation.  They stay out of the join by
    # viewer, which would bring those of all hosts into one task.
    known = rows.where(F.col("viewer_id").isNotNull()).join(viewers, "viewer_id", "left")
    rows = known.unionByName(rows.where(F.col("viewer_id").isNull()), allowMissingColumns=True)
    return rank_visits(rows, "start_at").select(*VISIT_COLUMNS)


def host_segment_snapshot(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Each eligible host with its show-host segment at the end of the month.

    The hosts of live_visits are exactly the hosts of eligible shows (every
    eligible show has at least one live_visits row), so the views are not
    needed here.
    """
    hosts = eligible_shows(src, p).select("creator_id").distinct()
    return segments_in_force(
        hosts, ["creator_id"], "creator_id", date_lit(p.month_start),
        src.user_segments, "month", p.as_of, edge="end",
    )


def host_viewer_depth(visits: DataFrame) -> DataFrame:
    """Highest lifetime visit rank per host and viewer.

    The visits are already partitioned by (viewer, host) for their rank, so
    this aggregate adds no exchange.
    """
    return visits.groupBy("creator_id", "live_show_host_activated_at", "viewer_id").agg(
        F.max("no_of_shows_viewed").alias("max_no_of_shows_viewed")
    )


def lapsed_repeat_viewers(src: Sources, visits: DataFrame, p: Params = DEFAULTS, depth: int = 5) -> DataFrame:
    """Viewers beyond their ``depth``-th visit to a host who have stayed away since the
    report month began, though the host ran shows, and how many they missed.

    A last visit is the start of one of the host's shows, so the shows missed are
    those behind it in the host's order: no pair meets every later show."""
    start = ts_lit(p.month_start)
    pairs = visits.where("viewer_id <> creator_id").groupBy("creator_id", "viewer_id").agg(
        F.max("no_of_shows_viewed").alias("max_no_of_shows_viewed"), F.max("start_at").alias("last_visit_at")
    )
    lapsed = pairs.where((F.col("max_no_of_shows_viewed") > depth) & (F.col("last_visit_at") < start))
    shows = eligible_shows(src, p).where(F.col("start_at") < ts_lit(p.as_of)).groupBy("creator_id", "start_at").agg(F.count("*").alias("_shows"))
    latest_first = Window.partitionBy("creator_id").orderBy(F.desc("start_at"))
    behind = F.sum("_shows").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    shows = shows.select("creator_id", F.col("start_at").alias("last_visit_at"), behind.alias("missed_shows"), F.first("start_at").over(latest_first).alias("_latest"))
    return lapsed.join(shows.where(F.col("_latest") >= start), ["creator_id", "last_visit_at"]).select(
        "creator_id", "viewer_id", "max_no_of_shows_viewed", "last_visit_at", "missed_shows"
    )


def host_show_recency(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Latest eligible show start and number of eligible shows per host
    (show ids are unique, so counting rows counts shows)."""
    return (
        eligible_shows(src, p)
        .groupBy("creator_id")
        .agg(
            F.max("start_at").alias("latest_live_show_start_at"),
            F.count("show_id").alias("count_live_shows"),
        )
    )


def _loyalty_counts() -> list[Column]:
    d = F.col("max_no_of_shows_viewed")
    return [
        F.count("viewer_id").alias("viewer_count"),
        F.count(F.when(d == 1, F.col("viewer_id"))).alias("new_viewer_to_the_host"),
        F.count(F.when(d > 5, F.col("viewer_id"))).alias("viewer_viewed_5th_plus_show_of_the_host"),
        F.count(F.when(d > 20, F.col("viewer_id"))).alias("viewer_viewed_20th_plus_show_of_the_host"),
    ]


def host_loyalty(depth: DataFrame, recency: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per host and snapshot segment: all viewers, and those at depth 1,
    above 5 and above 20 visits.  NULL viewers never count.

    ``depth`` holds one row per host and viewer, so a plain count is the
    distinct count, without the extra shuffle of a distinct aggregate."""
    counts = depth.groupBy("creator_id", "live_show_host_activated_at").agg(*_loyalty_counts())
    return _with_host_state(counts, recency, snapshot).select(
        "creator_id", "live_show_host_activated_at", "latest_live_show_start_at",
        "count_live_shows", "host_segment", "viewer_count", "new_viewer_to_the_host",
        "viewer_viewed_5th_plus_show_of_the_host", "viewer_viewed_20th_plus_show_of_the_host",
    )


def _with_host_state(counts: DataFrame, recency: DataFrame, snapshot: DataFrame) -> DataFrame:
    return counts.join(recency, "creator_id", "left").join(snapshot, "creator_id", "left")


def _host_sales(rollup: DataFrame) -> DataFrame:
    live = ~F.col("_silent")
    return rollup.groupBy("creator_id").agg(
        F.count("show_id").alias("total_shows"),
        F.count(F.when(live, F.col("show_id"))).alias("total_live_shows"),
        F.sum(F.when(live, F.col("auction_count")).otherwise(F.lit(0))).alias("total_live_auctions"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_order_items").alias("total_order_items"),
        F.sum("total_nz_order_items").alias("total_nz_order_items"),
        cents_to_money(F.sum("_gmv_cents")).alias("total_order_gmv"),
    )


def host_lifetime_sales(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Per host over all started shows of every domain, silent ones included."""
    shows = src.live_shows.where(F.col("start_at").isNotNull())
    return _host_sales(show_sales_rollup(shows, src.auctions, src.show_orders))


def host_period_sales(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """:func:`host_lifetime_sales` for shows starting in the report month; an
    order belongs to the month of its show, whenever it was placed."""
    shows = src.live_shows.where(_in_month(p))
    return _host_sales(show_sales_rollup(shows, src.auctions, src.show_orders))


def host_period_audience(period_visits: DataFrame) -> DataFrame:
    """Per host for the month: distinct viewers, viewers activated on the day
    of a show they watched, and engaged viewers.

    Reduced per (host, viewer) first and counted per host second, which
    avoids the row expansion of three distinct aggregates and spreads a hot
    host over its viewers.
    """
    new = F.to_date("start_at") == F.to_date("show_viewer_activated_at")
    per_viewer = period_visits.groupBy("creator_id", "viewer_id").agg(
        F.max(F.coalesce(new, F.lit(False))).alias("_new"),
        F.max(F.col("is_engaged_viewer") == F.lit("Yes")).alias("_engaged"),
    )
    known = F.col("viewer_id").isNotNull()
    return per_viewer.groupBy("creator_id").agg(
        F.count("viewer_id").alias("unique_viewer"),
        F.count(F.when(known & F.col("_new"), F.lit(1))).alias("new_viewer"),
        F.count(F.when(known & F.col("_engaged"), F.lit(1))).alias("engaged_viewer"),
    )


def host_period_buyers(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Per host, from distinct orders of the month's shows: buyers with
    non-giveaway items, orders, items, non-giveaway items and sales.

    Non-giveaway items are ``items - giveaway items`` per order and NULL when
    either is NULL, so such an order adds nothing to them.
    """
    shows = src.live_shows.where(_in_month(p)).select("show_id", "creator_id")
    orders = distinct_orders(src.show_orders).join(shows, "show_id", "inner")
    nz = F.col("order_number_items") - F.col("order_number_items_giveaway")
    per_buyer = (
        orders.withColumn("_nz", nz)
        .groupBy("creator_id", "buyer_id")
        .agg(
            F.max(F.coalesce(F.col("_nz") > 0, F.lit(False))).alias("_nz_buyer"),
            F.count("order_id").alias("_orders"),
            F.sum(zero("order_number_items")).alias("_items"),
            F.sum(zero("_nz")).alias("_nz_items"),
            F.sum(zero("order_gmv_usd")).alias("_cents"),
        )
    )
    return per_buyer.groupBy("creator_id").agg(
        F.count(F.when(F.col("_nz_buyer") & F.col("buyer_id").isNotNull(), F.lit(1))).alias("total_nz_buyer"),
        F.sum("_orders").alias("total_orders"),
        F.sum("_items").alias("total_order_items"),
        F.sum("_nz_items").alias("total_nz_order_items"),
        cents_to_money(F.sum("_cents")).alias("total_order_gmv"),
    )


def host_audience(visits: DataFrame, milestones: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The counts of :func:`host_loyalty` and :func:`host_period_audience` from
    one pass over the lifetime visits.

    A viewer's days with a host in the report month are bits of a number, which
    is compared with the day of the viewer's activation once per host and viewer."""
    in_month = _in_month(p)

    def day(c: str) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.dayofmonth(c) - 1)

    per_viewer = visits.groupBy("creator_id", "live_show_host_activated_at", "viewer_id").agg(
        F.max("no_of_shows_viewed").alias("max_no_of_shows_viewed"),
        F.bit_or(F.when(in_month, day("start_at"))).alias("_days"),
        F.max(F.when(in_month, F.col("is_engaged_viewer") == F.lit("Yes"))).alias("_engaged"),
    )
    activated = F.col("show_viewer_activated_at")
    activations = (
        milestones.where((activated >= ts_lit(p.month_start)) & (activated < ts_lit(p.month_end)))
        .groupBy(F.col("user_id").alias("viewer_id"))
        .agg(F.bit_or(day("show_viewer_activated_at")).alias("_activation"))
    )
    new = F.col("_days").bitwiseAND(F.col("_activation")) != 0
    month = {
        "unique_viewer": F.col("_days").isNotNull(),
        "new_viewer": new,
        "engaged_viewer": F.col("_engaged"),
    }
    counts = per_viewer.join(activations, "viewer_id", "left").groupBy("creator_id", "live_show_host_activated_at").agg(
        *_loyalty_counts(),
        F.count("_days").alias("_in_month"),
        *[F.count(F.when(test, F.col("viewer_id"))).alias(name) for name, test in month.items()],
    )
    return counts.withColumns({name: F.when(F.col("_in_month") > 0, F.col(name)) for name in month}).drop("_in_month")


def host_sales(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Lifetime and report-month sales and the month's buyers of every host of a
    started show, from one pass over the orders; names as in the scorecard."""
    shows = src.live_shows.where(F.col("start_at").isNotNull()).select(
        "show_id", "creator_id", (~silent_test()).alias("_live"), _in_month(p).alias("_month")
    )
    live, month = F.col("_live"), F.col("_month")
    auctions = F.when(live, zero("auction_count")).otherwise(F.lit(0))
    counts = shows.join(show_auction_counts(src.auctions), "show_id", "left").groupBy("creator_id").agg(
        F.count("show_id").alias("total_lifetime_shows"),
        F.count(F.when(live, F.col("show_id"))).alias("total_lifetime_live_shows"),
        F.sum(auctions).alias("total_lifetime_live_auctions"),
        F.count(F.when(month, F.lit(1))).alias("_month_rows"),
        F.count(F.when(month, F.col("show_id"))).alias("total_shows"),
        F.count(F.when(month & live, F.col("show_id"))).alias("total_live_shows"),
        F.sum(F.when(month, auctions)).alias("total_live_auctions"),
    )
    items, gifts = F.col("order_number_items"), F.col("order_number_items_giveaway")
    sums = {
        "order_items": zero("order_number_items"),
        "nz_order_items": zero("order_number_items") - zero("order_number_items_giveaway"),
        "order_gmv": zero("order_gmv_usd"),
    }
    per_buyer = distinct_orders(src.show_orders).join(shows, "show_id").groupBy("creator_id", "buyer_id").agg(
        *[F.sum(c).alias(f"_all_{name}") for name, c in sums.items()],
        *[F.sum(F.when(month, c)).alias(f"_month_{name}") for name, c in sums.items()],
        F.max(F.when(month, F.coalesce(items - gifts > 0, F.lit(False)))).alias("_nz_buyer"),
    )
    orders = per_buyer.groupBy("creator_id").agg(
        *[F.sum(f"_{span}_{name}").alias(f"_{span}_{name}") for span in ("all", "month") for name in sums],
        F.count("_nz_buyer").alias("_month_buyers"),
        F.count(F.when(F.col("_nz_buyer"), F.col("buyer_id"))).alias("_nz_buyers"),
    )
    ran = F.col("_month_rows") > 0
    return counts.join(orders, "creator_id", "left").select(
        "creator_id", "total_lifetime_shows", "total_lifetime_live_shows", "total_lifetime_live_auctions",
        zero("_all_order_items").alias("total_lifetime_order_items"),
        zero("_all_nz_order_items").alias("total_lifetime_nz_gmv_order_items"),
        cents_to_money(zero("_all_order_gmv")).alias("total_lifetime_order_gmv"),
        *[F.when(ran, F.col(c)).alias(c) for c in ("total_shows", "total_live_shows", "total_live_auctions")],
        F.when(ran, zero("_month_order_items")).alias("total_order_items"),
        F.when(ran, zero("_month_nz_order_items")).alias("total_nz_order_items"),
        F.when(F.col("_month_buyers") > 0, F.col("_nz_buyers")).alias("total_nz_buyer"),
        F.when(ran, cents_to_money(zero("_month_order_gmv"))).alias("total_order_gmv"),
    )


def host_scorecard(
    loyalty: DataFrame,
    lifetime: DataFrame,
    audience: DataFrame,
    period_sales: DataFrame,
    buyers: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Lifetime and report-month measures for each loyalty row; a missing
    match leaves the measure NULL (an idle host is not zero-filled)."""
    life = lifetime.select(
        "creator_id",
        F.col("total_shows").alias("total_lifetime_shows"),
        F.col("total_live_shows").alias("total_lifetime_live_shows"),
        F.col("total_live_auctions").alias("total_lifetime_live_auctions"),
        F.col("total_order_items").alias("total_lifetime_order_items"),
        F.col("total_nz_order_items").alias("total_lifetime_nz_gmv_order_items"),
        F.col("total_order_gmv").alias("total_lifetime_order_gmv"),
    )
    month = period_sales.select(
        "creator_id", "total_shows", "total_live_shows", "total_live_auctions",
        "total_order_items", "total_nz_order_items", "total_order_gmv",
    )
    nz_buyers = buyers.select("creator_id", "total_nz_buyer")
    sales = life.join(month, "creator_id", "left").join(nz_buyers, "creator_id", "left")
    return scorecard_rows(loyalty.join(audience, "creator_id", "left"), sales, names)


def scorecard_rows(hosts: DataFrame, sales: DataFrame, names: DataFrame) -> DataFrame:
    """The scorecard of ``hosts`` (loyalty rows with the month's audience)."""
    user = names.select(F.col("user_id").alias("creator_id"), "username")
    return hosts.join(sales, "creator_id", "left").join(user, "creator_id", "left").select(
        "creator_id", "username",
        F.to_date("live_show_host_activated_at").alias("live_show_host_activated_date"),
        F.to_date("latest_live_show_start_at").alias("recent_live_show_start_date"),
        F.col("host_segment").alias("host_segment_as_of_period_end"),
        F.col("viewer_count").alias("total_lifetime_unique_viewers"),
        *SCORECARD_COLUMNS[6:],
    )


class Shortlist:
    """All tables of the host shortlist for one source bundle and parameters.

    Attributes are built lazily and cached on the object, so the reports share
    one plan for their common inputs.
    """

    def __init__(self, src: Sources, p: Params = DEFAULTS):
        self.src, self.p = src, p
        self._cache: dict[str, DataFrame] = {}
        self._pinned = False

    def pin(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example the stored copy) as table ``name`` from now on."""
        self._cache[name] = df
        self._pinned = True

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def live_visits(self):
        return self._get("live_visits", lambda: live_visits(self.src, self.p))

    @property
    def host_segment_snapshot(self):
        return self._get("host_segment_snapshot", lambda: host_segment_snapshot(self.src, self.p))

    @property
    def host_viewer_depth(self):
        return self._get("host_viewer_depth", lambda: host_viewer_depth(self.live_visits))

    @property
    def host_show_recency(self):
        return self._get("host_show_recency", lambda: host_show_recency(self.src, self.p))

    @property
    def host_loyalty(self):
        return self._get(
            "host_loyalty",
            lambda: host_loyalty(self.host_viewer_depth, self.host_show_recency, self.host_segment_snapshot),
        )

    @property
    def host_lifetime_sales(self):
        return self._get("host_lifetime_sales", lambda: host_lifetime_sales(self.src, self.p))

    @property
    def period_live_visits(self):
        return self._get("period_live_visits", lambda: period_live_visits(self.src, self.p))

    @property
    def host_period_audience(self):
        return self._get("host_period_audience", lambda: host_period_audience(self.period_live_visits))

    @property
    def host_period_sales(self):
        return self._get("host_period_sales", lambda: host_period_sales(self.src, self.p))

    @property
    def host_period_buyers(self):
        return self._get("host_period_buyers", lambda: host_period_buyers(self.src, self.p))

    @property
    def host_scorecard(self):
        """Joined from the host tables where these are stored; otherwise built
        with one pass over the views and one over the orders."""
        return self._get("host_scorecard", self._stored_scorecard if self._pinned else self._whole_scorecard)

    def _stored_scorecard(self):
        return host_scorecard(
            self.host_loyalty, self.host_lifetime_sales, self.host_period_audience,
            self.host_period_sales, self.host_period_buyers, self.src.user_names,
        )

    def _whole_scorecard(self):
        audience = host_audience(self.live_visits, self.src.user_milestones, self.p)
        hosts = _with_host_state(audience, self.host_show_recency, self.host_segment_snapshot)
        return scorecard_rows(hosts, host_sales(self.src, self.p), self.src.user_names)


# ---------------------------------------------------------------- reports


def hosts_with_repeat_audience(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Scorecard rows with more than ``repeat_threshold`` viewers beyond their
    fifth visit, largest first."""
    m = "viewer_viewed_5th_plus_show_of_the_host"
    return (
        scorecard.where(F.col(m) > p.repeat_threshold)
        .drop("viewer_viewed_20th_plus_show_of_the_host")
        .orderBy(F.col(m).desc_nulls_first())
    )


def hosts_with_loyal_audience(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Scorecard rows with more than ``loyal_threshold`` viewers beyond their
    twentieth visit, largest first."""
    m = "viewer_viewed_20th_plus_show_of_the_host"
    return (
        scorecard.where(F.col(m) > p.loyal_threshold)
        .drop("viewer_viewed_5th_plus_show_of_the_host")
        .orderBy(F.col(m).desc_nulls_first())
    )


def _with_activity_bucket(scorecard: DataFrame) -> DataFrame:
    return scorecard.withColumn(
        "no_of_live_shows_hosted_bucket", activity_bucket("total_shows", "total_live_shows")
    )


def host_activity_distribution(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Scorecard rows by segment and report-month activity bucket, with how
    many pass each shortlist threshold."""
    keys = ["host_segment_as_of_period_end", "no_of_live_shows_hosted_bucket"]
    return (
        _with_activity_bucket(scorecard)
        .groupBy(*keys)
        .agg(
            F.count("creator_id").alias("host_count"),
            F.count(F.when(F.col("viewer_viewed_5th_plus_show_of_the_host") > p.repeat_threshold, F.col("creator_id"))).alias("viewed_5_plus"),
            F.count(F.when(F.col("viewer_viewed_20th_plus_show_of_the_host") > p.loyal_threshold, F.col("creator_id"))).alias("viewed_20_plus"),
        )
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    )


def _sales_distribution(hosts: DataFrame) -> DataFrame:
    """Counts, non-giveaway items and sales of the report month by segment and
    activity bucket (NULL sums stay NULL)."""
    keys = ["host_segment_as_of_period_end", "no_of_live_shows_hosted_bucket"]
    return (
        _with_activity_bucket(hosts)
        .groupBy(*keys)
        .agg(
            F.count("creator_id").alias("host_count"),
            F.sum("total_nz_order_items").alias("total_nz_order_items"),
            F.sum("total_order_gmv").cast("decimal(38,2)").alias("total_order_gmv"),
        )
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    )


def repeat_host_sales_distribution(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The month's sales of hosts with more than ``repeat_threshold`` viewers
    beyond their fifth visit."""
    return _sales_distribution(scorecard.where(F.col("viewer_viewed_5th_plus_show_of_the_host") > p.repeat_threshold))


def loyal_host_sales_distribution(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The month's sales of hosts with more than ``loyal_threshold`` viewers
    beyond their twentieth visit."""
    return _sales_distribution(scorecard.where(F.col("viewer_viewed_20th_plus_show_of_the_host") > p.loyal_threshold))


def live_visits_preview(visits: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of live_visits, as a quick look before going on."""
    return visits.limit(n)


def top_loyal_hosts(loyalty: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` loyalty rows with the most viewers beyond their 20th visit;
    ties break on host and segment.  Planned as a top-k, not a full sort."""
    return loyalty.orderBy(
        F.col("viewer_viewed_20th_plus_show_of_the_host").desc_nulls_last(),
        F.col("creator_id").asc_nulls_last(),
        F.col("host_segment").asc_nulls_last(),
    ).limit(k)


def host_activity_buckets(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Every host of a started show, bucketed by the number of live shows
    run in the report month (any domain)."""
    started = src.live_shows.where(F.col("start_at").isNotNull())
    in_month = _in_month(p)
    per_host = started.groupBy("creator_id").agg(
        F.count(F.when(in_month, F.col("show_id"))).alias("_month_shows"),
        F.count(F.when(in_month & ~silent_test(), F.col("show_id"))).alias("_month_live"),
    )
    shows = F.when(F.col("_month_shows") > 0, F.col("_month_shows"))
    live = F.when(F.col("_month_shows") > 0, F.col("_month_live"))
    return per_host.select(
        "creator_id",
        shows.alias("month_shows"),
        live.alias("month_live_shows"),
        activity_bucket(shows, live).alias("no_of_live_shows_hosted_bucket"),
    )
