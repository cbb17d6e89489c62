"""How many visits a host's viewers take until they buy from the host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.visits import rank_visits
from hostlens.sources.tables import Sources


def first_purchase_by_visit(src: Sources) -> DataFrame:
    """Per host and visit number: ``waiting_viewers``, who had bought nothing from the
    host at an earlier visit, and ``first_buyers``, those of them who did at this one.

    A visit has a purchase if its viewer ordered more items of the show than were
    given away, whenever that was; an order without both numbers is none.  Shows that
    start together share a visit number, and a viewer counts once for each.

    Visits meet their orders by show and viewer and are then numbered by viewer and
    host.  The first number with a purchase is taken over the same rows, in the same
    partitions, so that no pair is joined with itself."""
    visits = src.show_views.where("viewer_id is not null").select("show_id", "viewer_id").distinct()
    paid = src.show_orders.where("order_number_items - order_number_items_giveaway > 0")
    paid = paid.select("show_id", F.col("buyer_id").alias("viewer_id"), F.lit(True).alias("bought")).distinct()
    shows = src.live_shows.select("show_id", "creator_id", "start_at")
    ranked = rank_visits(visits.join(paid, ["show_id", "viewer_id"], "left").join(shows, "show_id"), "start_at")
    number = F.col("no_of_shows_viewed")
    first = F.min(F.when(F.col("bought"), number)).over(Window.partitionBy("viewer_id", "creator_id"))
    waiting = ranked.select("creator_id", "viewer_id", number, first.alias("first")).where("first is null or first >= no_of_shows_viewed").distinct()
    return waiting.groupBy("creator_id", "no_of_shows_viewed").agg(
        F.count("*").alias("waiting_viewers"), F.count_if(F.coalesce(F.col("first") == number, F.lit(False))).alias("first_buyers")
    )
