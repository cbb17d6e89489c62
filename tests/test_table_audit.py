"""Orphan rows are set apart whole; the share of first purchases adds up to a host's buyers."""

import datetime as dt

from frames import show, sources, view
from pyspark.sql import functions as F

from hostlens import queries
from hostlens.plans.first_purchases import first_purchase_by_visit
from hostlens.plans.incremental import run_folder
from hostlens.plans.table_audit import raw_table_audit
from hostlens.sources.store import TableStore
from hostlens.sources.tables import SCHEMAS

T = dt.datetime(2025, 2, 3)


def test_orphans_are_stored_whole_and_replaced(spark, scratch):
    # Made up for this test: user 9 and show 99 are unknown.
    src = sources(
        spark, live_shows=[show(10, 1, "2025-01-06 10:00:00")], user_milestones=[(1, None, None, None), (7, None, None, None)],
        show_views=[view(10, 7, 1, 2.0), view(10, 9, 1), view(10, 9, 1), view(99, 9, 1), view(10, None, None)],
        show_orders=[(1, None, 7, 1, 0, 5, T)], user_segments=[(9, "host", None, T, None)],
    )
    root = f"{scratch}/raw"
    for name in SCHEMAS:
        getattr(src, name).write.parquet(f"{root}/{name}.parquet")
    store = TableStore(spark, run_folder(spark, "raw_table_audit", root, f"{scratch}/store"))
    for _ in range(2):
        found = {r.table_name: tuple(r)[1:] for r in raw_table_audit(spark, root, f"{scratch}/store").collect()}
        assert len(found) == len(SCHEMAS)
        assert found["show_views"] == (5, 1, 3) and found["show_orders"] == (1, 0, 0) and found["user_segments"] == (1, 0, 1)
        assert found["auctions"] == (0, 0, 0)
        apart = store.read("orphans_show_views")
        assert apart.schema == SCHEMAS["show_views"]
        assert sorted(map(str, apart.collect())) == sorted(map(str, src.show_views.where("viewer_id = 9").collect()))


def test_first_purchases_by_hand(spark):
    # Made up for this test: shows 10 and 11 start together, so they share visit number 1.
    start = "2025-01-06 10:00:00"
    src = sources(
        spark, live_shows=[show(10, 1, start), show(11, 1, start), show(12, 1, "2025-01-07 10:00:00"), show(13, 1, "2025-01-08 10:00:00")],
        show_views=[view(s, v, 1) for v in (7, 8) for s in (10, 11, 12, 13)] + [view(10, 9, 1), view(10, 9, 1)],
        show_orders=[(1, 12, 7, 2, 1, 5, T), (2, 13, 7, 1, 0, 5, T), (3, 10, 8, 1, 1, 5, T), (4, 10, 9, None, 0, 5, T), (5, 11, 9, 1, 0, 5, T)],
    )
    assert sorted(tuple(r) for r in first_purchase_by_visit(src).collect()) == [(1, 1, 3, 0), (1, 3, 2, 1), (1, 4, 1, 0)]


def test_first_buyers_add_up_to_all_buyers(spark, data_dir):
    root = data_dir("sf0.001")
    found = queries.first_purchase_by_visit(spark, root)
    assert found.where("first_buyers > waiting_viewers or waiting_viewers = 0").count() == 0
    views, orders = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("show_views", "show_orders"))
    paid = orders.where("order_number_items > order_number_items_giveaway").select("show_id", F.col("buyer_id").alias("viewer_id"))
    hosts = spark.read.parquet(f"{root}/live_shows.parquet").select("show_id", "creator_id")
    buyers = views.join(paid, ["show_id", "viewer_id"], "left_semi").join(hosts, "show_id").groupBy("creator_id").agg(F.count_distinct("viewer_id").alias("n"))
    assert sorted(map(tuple, buyers.collect())) == sorted(tuple(r) for r in found.groupBy("creator_id").agg(F.sum("first_buyers")).where("`sum(first_buyers)` > 0").collect())
