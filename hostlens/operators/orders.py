"""Order de-duplication, attribution to views and per-show sales rollups.

Orders arrive with exact repeated rows; every measure counts a repeated order
once.  Sums are taken over cents and scaled to dollars once at the end, so the
money is exact.

Attribution: an order belongs to a view row when it is for the same show and
its buyer is the viewer.  Orders are first reduced to one row per (show,
buyer) -- map-side partial aggregation makes this cheap even for a buyer with
a huge share of the orders -- and only then joined, so an order can never
multiply with repeated view, follow or segment rows.  The reduced frame is
hash partitioned on (show_id, buyer_id), the same layout as the per-(show,
viewer) view pairs, so the attribution join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import cents_to_money, silent_test, zero

ORDER_COLUMNS = (
    "order_id", "show_id", "buyer_id", "order_number_items",
    "order_number_items_giveaway", "order_gmv_usd",
)


def distinct_orders(orders: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """Orders with a show, repeated identical rows collapsed."""
    return orders.where(F.col("show_id").isNotNull()).select(*columns).distinct()


def orders_per_show_buyer(orders: DataFrame) -> DataFrame:
    """One row per (show_id, buyer_id) with zero-filled order totals.

    Columns: show_id, buyer_id, total_orders, total_order_items,
    total_order_number_items_giveaway, _gmv_cents.
    """
    return (
        distinct_orders(orders)
        .groupBy("show_id", "buyer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum(zero("order_number_items")).alias("total_order_items"),
            F.sum(zero("order_number_items_giveaway")).alias("total_order_number_items_giveaway"),
            F.sum(zero("order_gmv_usd")).alias("_gmv_cents"),
        )
    )


def attribute_orders(pairs: DataFrame, per_buyer: DataFrame) -> DataFrame:
    """Adds order totals (0 when none) and ``is_ordered`` (``yes``/``no``) to
    per-(show_id, viewer_id) rows."""
    o = per_buyer.withColumnRenamed("buyer_id", "viewer_id").withColumn("_ordered", F.lit(True))
    joined = pairs.join(o, ["show_id", "viewer_id"], "left")
    return joined.select(
        *[c for c in pairs.columns],
        F.when(F.col("_ordered"), F.lit("yes")).otherwise(F.lit("no")).alias("is_ordered"),
        zero("total_orders").alias("total_orders"),
        zero("total_order_items").alias("total_order_items"),
        zero("total_order_number_items_giveaway").alias("total_order_number_items_giveaway"),
        zero("_gmv_cents").alias("_gmv_cents"),
    )


def show_order_totals(orders: DataFrame) -> DataFrame:
    """Per show: distinct orders, items, non-giveaway items and cents (zero-filled)."""
    return (
        distinct_orders(orders)
        .groupBy("show_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum(zero("order_number_items")).alias("total_order_items"),
            (F.sum(zero("order_number_items")) - F.sum(zero("order_number_items_giveaway"))).alias(
                "total_nz_order_items"
            ),
            F.sum(zero("order_gmv_usd")).alias("_gmv_cents"),
        )
    )


def show_auction_counts(auctions: DataFrame) -> DataFrame:
    """Per show: distinct auctions."""
    return (
        auctions.where(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count_distinct("auction_id").alias("auction_count"))
    )


def show_sales_rollup(shows: DataFrame, auctions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per show with its auctions and order totals, each child
    aggregated on its own before the join so neither multiplies the other.

    Columns: show_id, creator_id, is_silent_show (bool ``_silent``),
    start_at, auction_count, total_orders, total_order_items,
    total_nz_order_items, _gmv_cents (all zero-filled).
    """
    base = shows.select("show_id", "creator_id", "start_at", silent_test().alias("_silent"))
    joined = base.join(show_auction_counts(auctions), "show_id", "left").join(
        show_order_totals(orders), "show_id", "left"
    )
    return joined.select(
        "show_id", "creator_id", "start_at", "_silent",
        zero("auction_count").alias("auction_count"),
        zero("total_orders").alias("total_orders"),
        zero("total_order_items").alias("total_order_items"),
        zero("total_nz_order_items").alias("total_nz_order_items"),
        zero("_gmv_cents").alias("_gmv_cents"),
    )


def money(col: str = "_gmv_cents"):
    return cents_to_money(F.col(col))
