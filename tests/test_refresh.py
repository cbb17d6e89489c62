"""A refreshed weekly fact equals a full build, and leaves files alone that nothing changed."""

import datetime as dt
import glob
import os

from frames import show, sources, view

from hostlens.plans.affinity import weekly_affinity_fact
from hostlens.plans.incremental import build_weekly_fact, changed_rows, refresh_weekly_fact, stored_weekly_fact

T = dt.datetime(2025, 2, 3)
# Made up for these tests: host 1 has a busy, an empty and a nameless show, host 2 one show.
SHOWS = [show(10, 1, "2025-01-06 10:00:00"), show(11, 1, "2025-01-13 10:00:00"), show(12, 1, "2025-01-20 10:00:00"), show(13, 1, "2025-01-27 10:00:00"), show(20, 2, "2025-01-06 10:00:00")]
OLD_VIEWS = [view(11, 7, 1, 5.0), view(13, 7, 1, 0.1), view(12, None, 1), view(20, 7, 2, 3.0), view(20, 8, 2)]
OLD_ORDERS = [(1, 11, 7, 2, 0, 500, T), (2, 10, 7, 1, 0, 300, T)]
NEW_VIEWS = [view(10, 7, 1), view(13, 7, 1, 9.0), view(12, 8, 1, 2.0)]
NEW_ORDERS = [(1, 11, 7, 2, 0, 500, T), (3, 11, 7, 1, 0, 250, T), (4, 12, 9, 1, 0, 100, T)]


def both(spark):
    old = sources(spark, live_shows=SHOWS, show_views=OLD_VIEWS, show_orders=OLD_ORDERS)
    new = sources(spark, show_views=NEW_VIEWS, show_orders=NEW_ORDERS)
    whole = old.replace(show_views=old.show_views.union(new.show_views), show_orders=old.show_orders.union(new.show_orders))
    return old, new, whole


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_ends_where_a_full_build_ends(spark, scratch):
    old, new, whole = both(spark)
    path = f"{scratch}/fact"
    build_weekly_fact(spark, path, old, buckets=16)
    files = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("_bucket")}
    for _ in range(2):
        refresh_weekly_fact(spark, path, whole, new.show_views, new.show_orders, buckets=16)
        assert rows(stored_weekly_fact(spark, path, whole)) == rows(weekly_affinity_fact(whole))
    kept = [d for d in files if sorted(os.listdir(f"{path}/{d}")) == files[d]]
    assert len(files) == 2 and len(kept) == 1


def test_only_rows_that_differ_change(spark):
    old, new, whole = both(spark)
    changed = changed_rows(whole, weekly_affinity_fact(old), new.show_views, new.show_orders)
    before, after = weekly_affinity_fact(old), weekly_affinity_fact(whole)
    assert rows(changed.where("_change = 1").drop("_change")) == rows(after.exceptAll(before))
    assert rows(changed.where("_change = -1").drop("_change")) == rows(before.exceptAll(after))


def test_named_views_of_the_past_are_not_read(spark):
    old, new, whole = both(spark)
    without = whole.replace(show_views=whole.show_views.where("viewer_id is null"))
    stored = weekly_affinity_fact(old)
    assert rows(changed_rows(without, stored, new.show_views, new.show_orders)) == rows(changed_rows(whole, stored, new.show_views, new.show_orders))


def test_steps_of_a_refresh_are_kept_as_parquet(spark, scratch):
    old, new, whole = both(spark)
    build_weekly_fact(spark, f"{scratch}/fact", old, buckets=16)
    uncompressed = lambda: glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/rdd-*")
    before = uncompressed()
    refresh_weekly_fact(spark, f"{scratch}/fact", whole, new.show_views, new.show_orders, buckets=16)
    assert uncompressed() == before
