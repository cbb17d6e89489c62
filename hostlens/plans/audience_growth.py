"""How hosts' audiences grow: month by month, and where new viewers come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS, Params, date_lit, ts_lit
from hostlens.functions.columns import month_start
from hostlens.operators.visits import rank_visits
from hostlens.plans.shortlist import eligible_shows, live_visits
from hostlens.sources.tables import Sources

MILESTONES = (5, 20)  # a viewer beyond so many visits is a repeat, a loyal viewer


def known_visits(visits: DataFrame, shows: DataFrame) -> DataFrame:
    """Distinct (show, viewer) rows with the show's host and start; without shows that
    never started and without hosts who watch themselves."""
    started = shows.where("start_at is not null").select("show_id", "creator_id", "start_at")
    pairs = visits.where("viewer_id is not null").select("show_id", "viewer_id").distinct()
    return pairs.join(started, "show_id").where("viewer_id <> creator_id")


def host_audience_history(src: Sources, p: Params = DEFAULTS) -> DataFrame:
    """Per host and month: the shows, viewers, repeat and loyal viewers that the host
    had at the end of the month, from the month of the first show to the last complete
    one, months without shows included.

    A visit's number depends only on earlier visits, so every viewer enters each count
    once, in a month that never changes.  The months' newcomers are counted, and a
    running sum over at most one row per host and month does the rest: no visit is
    counted again for each later month."""
    before = F.col("start_at") < ts_lit(p.window_end)
    number = F.col("no_of_shows_viewed")
    reached = [F.min("start_at"), *[F.min(F.when(number > m, F.col("start_at"))) for m in MILESTONES]]
    names = ["show_count", "viewer_count", "repeat_viewers", "loyal_viewers"]
    one = lambda name, start: F.struct(month_start(start).alias("_month"), *[F.lit(int(n == name)).cast("long").alias(n) for n in names])

    visits = live_visits(src, p).where(before & F.col("viewer_id").isNotNull())
    viewers = visits.groupBy("creator_id", "viewer_id").agg(*[r.alias(n) for r, n in zip(reached, names[1:], strict=True)])
    viewers = viewers.select("creator_id", F.inline(F.array(*[one(n, n) for n in names[1:]]))).where("_month is not null")
    shows = eligible_shows(src, p).where(before).select("creator_id", F.inline(F.array(one("show_count", "start_at"))))
    gained = shows.unionByName(viewers).groupBy("creator_id", "_month").agg(*[F.sum(n).alias(n) for n in names])

    # A month without news repeats the sums of the one before, up to the host's next row.
    by_month = Window.partitionBy("creator_id").orderBy("_month")
    sums = gained.select("creator_id", "_month", F.lead("_month").over(by_month).alias("_next"), *[F.sum(n).over(by_month).alias(n) for n in names])
    last = F.add_months(F.coalesce("_next", date_lit(p.window_end)), -1)
    months = F.explode(F.sequence("_month", last, F.expr("interval 1 month")))
    return sums.select("*", months.alias("_at")).select("creator_id", F.date_format("_at", "yyyy-MM").alias("month"), *names)


def new_viewer_sources(src: Sources) -> DataFrame:
    """Per host and the host whom viewers watched last before they first came
    (``source_creator_id``, null if nobody): how many came, and how many of them went
    beyond their fifth visit.

    All windows run within a viewer, so visits are shuffled by viewer once.  The last
    host before a start is the smallest id among the viewer's shows at the start next
    before it."""
    visits = known_visits(src.show_views, src.live_shows)
    viewer = Window.partitionBy("viewer_id")
    placed = visits.withColumn("_place", F.dense_rank().over(viewer.orderBy("start_at")))
    placed = placed.withColumn("_source", F.min("creator_id").over(viewer.orderBy("_place").rangeBetween(-1, -1)))
    came = rank_visits(placed, "start_at").groupBy("viewer_id", "creator_id").agg(
        F.min_by("_source", "_place").alias("source_creator_id"), F.max("no_of_shows_viewed").alias("_depth")
    )
    return came.groupBy("creator_id", "source_creator_id").agg(
        F.count("*").alias("new_viewers"), F.count_if(F.col("_depth") > MILESTONES[0]).alias("repeat_viewers")
    )


def loyalty_milestones(visits: DataFrame, shows: DataFrame) -> DataFrame:
    """When each viewer became a repeat (5) and a loyal (20) viewer of a host: the start
    of their first visit beyond that number."""
    number = F.col("no_of_shows_viewed")
    passed = F.explode(F.filter(F.array(*map(F.lit, MILESTONES)), lambda m: number > m)).alias("milestone")
    ranked = rank_visits(known_visits(visits, shows), "start_at").where(number > MILESTONES[0])
    return ranked.select("creator_id", "viewer_id", "start_at", passed).groupBy("creator_id", "viewer_id", "milestone").agg(F.min("start_at").alias("reached_at"))
