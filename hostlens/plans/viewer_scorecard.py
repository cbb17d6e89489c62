"""One row per viewer: the hosts they keep coming back to, and what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import cents_to_money, zero
from hostlens.operators.orders import distinct_orders
from hostlens.sources.tables import Sources


def viewer_hosts(visits: DataFrame) -> DataFrame:
    """Per viewer the hosts watched, those beyond the 5th and 20th visit, and the main
    host: the one with most visits, then the one watched last, then the smaller id.

    The visits come partitioned by viewer and host, so only one row for each of these
    pairs moves."""
    pairs = visits.where("viewer_id <> creator_id").groupBy("viewer_id", "creator_id").agg(
        F.max("no_of_shows_viewed").alias("depth"), F.max("start_at").alias("last_at")
    )
    main = F.max(F.struct("depth", "last_at", (-F.col("creator_id")).alias("minus_id")))
    found = pairs.groupBy("viewer_id").agg(
        F.count("*").alias("hosts_watched"),
        F.count_if(F.col("depth") > 5).alias("repeat_hosts"),
        F.count_if(F.col("depth") > 20).alias("loyal_hosts"),
        main.alias("main"),
        F.max("last_at").alias("last_visit_at"),
    )
    return found.select(
        "viewer_id", "hosts_watched", "repeat_hosts", "loyal_hosts", (-F.col("main.minus_id")).alias("main_creator_id"),
        F.col("main.depth").alias("main_host_depth"), "last_visit_at",
    )


def viewer_scorecard(src: Sources, viewers: DataFrame) -> DataFrame:
    """The viewers of :func:`viewer_hosts` with their name, generation and orders in
    started shows of any kind, those of their main host apart."""
    shows = src.live_shows.where("start_at is not null").select("show_id", F.col("creator_id").alias("main_creator_id"))
    spent = distinct_orders(src.show_orders, ["order_id", "show_id", "buyer_id", "order_gmv_usd"]).join(shows, "show_id")
    spent = spent.groupBy(F.col("buyer_id").alias("viewer_id"), "main_creator_id").agg(F.count("*").alias("orders"), F.sum(zero("order_gmv_usd")).alias("cents"))
    own = F.col("spent.main_creator_id") == F.col("viewers.main_creator_id")
    sales = viewers.alias("viewers").join(spent.alias("spent"), "viewer_id").groupBy("viewer_id").agg(
        F.sum("orders").alias("orders"), F.sum("cents").alias("cents"), F.sum(F.when(own, F.col("cents"))).alias("main_cents")
    )
    names = src.user_names.select(F.col("user_id").alias("viewer_id"), "username")
    generations = src.user_generations.select(F.col("user_id").alias("viewer_id"), "generation")
    return viewers.join(sales, "viewer_id", "left").join(names, "viewer_id", "left").join(generations, "viewer_id", "left").select(
        "viewer_id", "username", F.coalesce("generation", F.lit("unknown")).alias("viewer_generation"),
        "hosts_watched", "repeat_hosts", "loyal_hosts", "main_creator_id", "main_host_depth", "last_visit_at",
        zero("orders").alias("total_orders"), cents_to_money(zero("cents")).alias("total_order_gmv"), cents_to_money(zero("main_cents")).alias("main_host_gmv"),
    )
