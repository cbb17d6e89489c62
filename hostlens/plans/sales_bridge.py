"""Why the sales of the weekly fact differ from the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import MONEY, cents_to_money, week_label, zero
from hostlens.plans.audience import order_attribution_gap
from hostlens.sources.tables import Sources

PARTS = ["total", "unattributed", "repeated", "reported"]


def weekly_sales_bridge(src: Sources, fact: DataFrame) -> DataFrame:
    """Per week of the show, orders and sales: all of them (``total``), those that the
    weekly ``fact`` leaves out as their buyer has no view of a known show
    (``unattributed``), those that it counts again because a show and viewer have
    several rows (``repeated``), and its own sums (``reported``).  Orders without a
    known, started show share the row without a week.

    The two sides are counted apart, so total - unattributed + repeated = reported
    checks the fact.  Orders are summed per show before they meet the shows, which
    leaves one row for all orders without a show."""
    shows = src.live_shows.select("show_id", week_label("start_at").alias("show_start_week"), F.lit(True).alias("_known"))
    gap = order_attribution_gap(src).join(shows, "show_id", "left")
    all_of = lambda m: F.col(f"attributed_{m}") + F.col(f"unattributed_{m}")
    missed = lambda m: F.when(F.col("_known"), F.col(f"unattributed_{m}")).otherwise(all_of(m))
    placed = gap.select("show_start_week", *[c for m in ("orders", "gmv") for c in (all_of(m).alias(f"total_{m}"), missed(m).alias(f"unattributed_{m}"))])

    nowhere = src.show_orders.where("show_id is null").select("order_id", "order_gmv_usd").distinct()
    nowhere = nowhere.agg(F.count("*").alias("total_orders"), cents_to_money(F.sum(zero("order_gmv_usd"))).alias("total_gmv")).where("total_orders > 0")
    nowhere = nowhere.select("*", F.col("total_orders").alias("unattributed_orders"), F.col("total_gmv").alias("unattributed_gmv"))

    sold = fact.where("total_orders > 0").groupBy("show_start_week", "show_id", "viewer_id")
    measures = {"orders": "total_orders", "gmv": "total_order_gmv"}
    sold = sold.agg(*[c for m, of in measures.items() for c in (F.sum(of).alias(f"reported_{m}"), F.max(of).alias(f"_once_{m}"))])
    sold = sold.select("show_start_week", *[c for m in measures for c in (F.col(f"reported_{m}"), (F.col(f"reported_{m}") - F.col(f"_once_{m}")).alias(f"repeated_{m}"))])

    rows = placed.unionByName(nowhere, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    kinds = {"orders": "bigint", "gmv": MONEY}
    return rows.groupBy("show_start_week").agg(*[zero(F.sum(f"{part}_{m}")).cast(kind).alias(f"{part}_{m}") for m, kind in kinds.items() for part in PARTS])
