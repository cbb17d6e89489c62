"""Hand-worked cases for the reporting rules, on tables built in the test."""

from decimal import Decimal

from frames import show, sources, ts, view
from pyspark.sql import functions as F

from hostlens.config import DEFAULTS
from hostlens.functions.columns import DEPTH_LABELS, bucket
from hostlens.plans import activity, affinity, parts, segment_history, shortlist

HOST = 10
HOST_MILESTONE = {"user_id": HOST, "live_show_host_activated_at": ts("2024-05-01 00:00:00"),
                  "show_host_activated_at": ts("2024-04-01 00:00:00"), "show_viewer_activated_at": None}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_week_start_is_the_sunday_on_or_before(spark):
    src = sources(spark, live_shows=[show(1, HOST, "2025-02-01 23:59:59"), show(2, HOST, "2025-02-02 00:00:00"),
                                     show(3, HOST, "2025-01-01 08:00:00"), show(4, HOST, None)])
    got = {r.show_id: (r.show_start_week, r.day_of_week) for r in parts.show_period_labels(src).collect()}
    assert got == {1: ("2025-01-26", 6), 2: ("2025-02-02", 0), 3: ("2024-12-29", 3), 4: (None, None)}


def test_ranks_tie_by_time_and_by_week(spark):
    starts = ["2025-02-03 10:00:00", "2025-02-04 10:00:00", "2025-02-05 10:00:00", "2025-02-10 10:00:00"]
    src = sources(spark, live_shows=[show(i, HOST, s) for i, s in enumerate(starts, 1)],
                  show_views=[view(i, 7, HOST, 5.0) for i in range(1, 5)])
    assert rows(parts.visit_rank_by_time(src), "show_id", "no_of_shows_viewed") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert rows(parts.visit_rank_by_week(src), "show_id", "no_of_shows_viewed") == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_final_tie_leaves_a_new_viewer(spark):
    src = sources(spark, live_shows=[show(1, HOST, "2025-01-05 10:00:00"), show(2, HOST, "2025-01-05 10:00:00")],
                  show_views=[view(1, 7, HOST, 5.0), view(2, 7, HOST, 5.0)], user_milestones=[HOST_MILESTONE])
    plan = shortlist.Shortlist(src)
    assert rows(plan.host_viewer_depth, "viewer_id", "max_no_of_shows_viewed") == [(7, 1)]
    assert rows(plan.host_loyalty, "viewer_count", "new_viewer_to_the_host") == [(1, 1)]


def test_rank_history_differs_between_weekly_and_monthly(spark):
    src = sources(spark, live_shows=[show(1, HOST, "2024-06-20 10:00:00"), show(2, HOST, "2024-09-03 10:00:00")],
                  show_views=[view(1, 7, HOST, 5.0), view(2, 7, HOST, 5.0)])
    weekly_fact = affinity.weekly_affinity_fact(src)
    monthly_fact = affinity.monthly_affinity_fact(src)
    assert rows(weekly_fact.where("show_id = 2"), "no_of_shows_viewed") == [(2,)]
    assert rows(monthly_fact.where("show_id = 2"), "no_of_shows_viewed") == [(1,)]


def test_trailing_months_leave_out_the_current_month(spark):
    starts = ["2024-06-30 23:00:00", "2024-07-01 00:00:00", "2025-02-28 23:00:00", "2025-03-01 00:00:00"]
    src = sources(spark, live_shows=[show(i, HOST, s) for i, s in enumerate(starts, 1)])
    p = DEFAULTS.with_(as_of="2025-03-15 00:00:00")
    assert rows(parts.trailing_month_shows(src, p), "show_id") == [(2,), (3,)]


def test_null_start_ranks_last(spark):
    src = sources(spark, live_shows=[show(1, HOST, None), show(2, HOST, "2025-01-05 10:00:00")],
                  show_views=[view(1, 7, HOST, 5.0), view(2, 7, HOST, 5.0)])
    assert rows(affinity.weekly_affinity_fact(src), "show_id", "no_of_shows_viewed") == [(1, 2), (2, 1)]


def _segments(end_of_x="2025-02-12 00:00:00"):
    return [
        {"id": HOST, "user_type": "show_host", "user_segment_daily": "X",
         "start_date": ts("2025-01-10 00:00:00"), "end_date": ts(end_of_x)},
        {"id": HOST, "user_type": "show_host", "user_segment_daily": "Y",
         "start_date": ts("2025-02-12 00:00:00"), "end_date": None},
        {"id": HOST, "user_type": "Show_Host", "user_segment_daily": "Z",
         "start_date": ts("2024-01-01 00:00:00"), "end_date": None},
    ]


def test_segment_change_by_week_month_and_month_end(spark):
    p = DEFAULTS.with_(as_of="2025-03-15 00:00:00")
    src = sources(spark, live_shows=[show(1, HOST, "2025-02-14 10:00:00"), show(2, HOST, "2025-02-16 10:00:00")],
                  user_segments=_segments(), user_milestones=[HOST_MILESTONE])
    assert rows(parts.host_segment_at_period_start(src, p, "week"), "show_id", "host_segment") == [(1, "X"), (2, "Y")]
    assert rows(parts.host_segment_at_period_start(src, p, "month"), "show_id", "host_segment") == [(1, "X"), (2, "X")]
    assert rows(shortlist.host_segment_snapshot(src, p), "host_segment") == [("Y",)]


def test_open_segment_in_the_report_month_gives_the_default(spark):
    p = DEFAULTS.with_(as_of="2025-02-28 00:00:00")
    src = sources(spark, live_shows=[show(1, HOST, "2025-02-14 10:00:00")], user_segments=_segments(),
                  user_milestones=[HOST_MILESTONE])
    assert rows(shortlist.host_segment_snapshot(src, p), "host_segment") == [("Segment 1: No Sales",)]


def test_overlapping_segments_give_two_rows(spark):
    segs = _segments(end_of_x="2025-04-30 00:00:00")
    src = sources(spark, live_shows=[show(1, HOST, "2025-02-14 10:00:00")], show_views=[view(1, 7, HOST, 5.0)],
                  user_segments=segs, user_milestones=[HOST_MILESTONE])
    plan = shortlist.Shortlist(src)
    assert rows(plan.host_segment_snapshot, "host_segment") == [("X",), ("Y",)]
    assert rows(plan.host_loyalty, "host_segment", "viewer_count") == [("X", 1), ("Y", 1)]


def test_silent_flag(spark):
    shows = [show(1, HOST, None, title="SiLeNt sale", type_="live"), show(2, HOST, None, title=None, type_="silent"),
             show(3, HOST, None, title=None, type_="live"), show(4, HOST, None, title="sale", type_="Silent"),
             show(5, HOST, None, title="sílent sale", type_="live "), show(6, HOST, None, title="si lent", type_=None)]
    got = rows(parts.show_silent_flags(sources(spark, live_shows=shows)), "show_id", "is_silent_show")
    assert got == [(1, "Yes"), (2, "Yes"), (3, "No"), (4, "No"), (5, "No"), (6, "No")]


def test_engagement_flag(spark):
    views = [view(1, 1, HOST, 0.99), view(1, 2, HOST, 1.0), view(1, 3, HOST, None, show_bid_clicks=1),
             view(1, 4, HOST, None), view(1, HOST, HOST, None, show_bid_clicks=1), view(1, None, HOST, 5.0)]
    got = rows(parts.view_engagement_flags(sources(spark, show_views=views)), "viewer_id", "is_engaged_viewer")
    assert sorted(got, key=str) == sorted(
        [(1, "No"), (2, "Yes"), (3, "Yes"), (4, "No"), (HOST, "No"), (None, "No")], key=str)


def test_pairs_are_counted_as_two_numbers(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (4, 4), (None, 5)], "viewer_id bigint, show_id bigint")
    assert df.select(F.count_distinct("viewer_id", "show_id")).first()[0] == 3


def test_repeated_follow_does_not_multiply_orders(spark):
    follow = {"host_id": HOST, "follower_id": 7, "follow_quarter": ts("2025-01-01 00:00:00").date()}
    order = {"order_id": 100, "show_id": 1, "buyer_id": 7, "order_number_items": 3,
             "order_number_items_giveaway": 0, "order_gmv_usd": 1000, "created_at": ts("2025-01-05 11:00:00")}
    src = sources(spark, live_shows=[show(1, HOST, "2025-01-05 10:00:00")], show_views=[view(1, 7, HOST, 5.0)],
                  host_follows=[follow, follow], show_orders=[order, order])
    got = rows(affinity.weekly_affinity_fact(src), "is_a_follower", "total_orders", "total_order_items", "total_order_gmv")
    assert got == [("Yes", 1, 3, Decimal("10.00"))]


def test_split_view_rows_each_carry_the_order(spark):
    order = {"order_id": 100, "show_id": 1, "buyer_id": 7, "order_number_items": 3,
             "order_number_items_giveaway": 0, "order_gmv_usd": 1000, "created_at": ts("2025-01-05 11:00:00")}
    src = sources(spark, live_shows=[show(1, HOST, "2025-01-05 10:00:00")],
                  show_views=[view(1, 7, HOST, 5.0), view(1, 7, HOST, 0.1)], show_orders=[order])
    got = rows(affinity.weekly_affinity_fact(src), "is_engaged_viewer", "is_ordered", "total_orders", "no_of_shows_viewed")
    assert got == [("No", "yes", 1, 1), ("Yes", "yes", 1, 1)]


def test_null_giveaway_count(spark):
    order = {"order_id": 100, "show_id": 1, "buyer_id": 7, "order_number_items": 3,
             "order_number_items_giveaway": None, "order_gmv_usd": 500, "created_at": ts("2025-02-05 11:00:00")}
    src = sources(spark, live_shows=[show(1, HOST, "2025-02-05 10:00:00")], show_orders=[order])
    assert rows(shortlist.host_period_sales(src), "total_nz_order_items") == [(3,)]
    assert rows(shortlist.host_period_buyers(src), "total_nz_order_items", "total_nz_buyer") == [(0, 0)]


def test_idle_host_keeps_null_month_measures(spark):
    src = sources(spark, live_shows=[show(1, HOST, "2025-01-05 10:00:00")], show_views=[view(1, 7, HOST, 5.0)],
                  user_milestones=[HOST_MILESTONE])
    card = shortlist.Shortlist(src).host_scorecard
    assert rows(card, "total_shows", "unique_viewer", "total_nz_buyer") == [(None, None, None)]
    dist = shortlist.host_activity_distribution(card)
    assert rows(dist, "no_of_live_shows_hosted_bucket", "host_count") == [(" No Shows", 1)]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(r,) for r in [1, 2, 5, 6, 20, 21]], "r bigint")
    got = [r[0] for r in df.select(bucket("r", DEPTH_LABELS)).collect()]
    assert got == [DEPTH_LABELS[i] for i in [0, 1, 1, 2, 2, 3]]


def test_host_activity_retention_across_year_and_gap(spark):
    src = sources(spark, live_shows=[
        show(1, 10, "2024-12-30 20:00:00"), show(2, 10, "2025-01-02 20:00:00"),
        show(3, 11, "2024-10-05 20:00:00"), show(4, 11, "2024-12-05 20:00:00"),
        show(5, 12, "2024-11-05 20:00:00", title="SiLeNt auction"), show(6, 12, "2024-12-06 20:00:00"),
        show(7, 13, None), show(8, 11, "2024-12-20 20:00:00", type_="silent"),
    ])
    got = rows(activity.host_activity_retention(src.live_shows), "show_month", "active_hosts", "returning_hosts",
               "new_or_back_hosts")
    assert got == [("2024-10", 1, 0, 1), ("2024-12", 3, 0, 3), ("2025-01", 1, 1, 0)]


def test_giveaway_conversion_window_and_host(spark):
    src = sources(
        spark,
        live_shows=[show(1, HOST, "2025-02-03 20:00:00"), show(2, HOST, "2025-03-03 20:00:00"),
                    show(3, HOST, "2025-03-10 20:00:00"), show(4, 11, "2025-02-04 20:00:00")],
        show_views=[view(1, v, HOST, 2.0, show_giveaways_entered_clicks=1) for v in (6, 7, 8, 9)]
        + [view(1, 5, HOST, 2.0)],
        show_orders=[
            (1, 2, 7, 1, 0, 100, ts("2025-03-03 21:00:00")),   # four weeks later: converted
            (2, 3, 8, 1, 0, 100, ts("2025-03-10 21:00:00")),   # five weeks later: too late
            (3, 4, 9, 1, 0, 100, ts("2025-02-04 21:00:00")),   # another host's show
            (4, 2, 6, 1, 1, 0, ts("2025-03-03 21:00:00")),     # giveaway order, no sales
            (5, 1, 5, 1, 0, 100, ts("2025-02-03 21:00:00")),   # bought but never entered
        ],
    )
    got = activity.giveaway_conversion(src.show_views, src.live_shows, src.show_orders)
    assert rows(got, "creator_id", "show_start_week", "giveaway_entrants", "converted_entrants") == [
        (HOST, "2025-02-02", 4, 1)
    ]


def test_live_visits_and_scorecard_of_one_host(spark):
    activated = {"user_id": HOST, "live_show_host_activated_at": ts("2024-05-01 00:00:00"), "show_host_activated_at": ts("2024-05-02 00:00:00"), "show_viewer_activated_at": None}
    starts = [f"2025-01-{d:02} 10:00:00" for d in range(1, 22)] + ["2025-02-03 10:00:00"]
    shows = [show(k, HOST, start) for k, start in enumerate(starts)] + [show(90, HOST, starts[0], type_="silent"), show(91, HOST, starts[0], domain="ca"), show(92, 8, starts[0])]
    views = [view(k, 7, HOST, 5.0) for k in range(22)] * 2 + [view(21, 6, HOST, 0.5), view(90, 6, HOST, 5.0), view(91, 6, HOST, 5.0), view(92, 6, 8, 5.0)]
    src = sources(spark, live_shows=shows, show_views=views, user_milestones=[activated], user_names=[{"user_id": HOST, "username": "made up"}])
    visits = shortlist.live_visits(src)
    assert sorted(rows(visits, "show_id", "viewer_id", "is_engaged_viewer", "no_of_shows_viewed")) == sorted([*[(k, 7, "Yes", k + 1) for k in range(22)], (21, 6, "No", 1)])
    month = shortlist.period_live_visits(src)
    assert sorted(rows(month, "show_id", "viewer_id", "no_of_shows_viewed")) == [(21, 6, 1), (21, 7, 1)]
    columns = ["creator_id", "username", "total_lifetime_unique_viewers", "new_viewer_to_the_host", "viewer_viewed_5th_plus_show_of_the_host",
               "viewer_viewed_20th_plus_show_of_the_host", "total_lifetime_shows", "total_lifetime_live_shows", "unique_viewer", "engaged_viewer", "total_shows"]
    assert rows(shortlist.Shortlist(src).host_scorecard, *columns) == [(HOST, "made up", 2, 1, 1, 1, 24, 23, 2, 1, 1)]


def test_moves_come_from_every_interval_with_the_latest_earlier_start(spark):
    kept = lambda label, start, end: {"id": HOST, "user_type": "show_host", "user_segment_daily": label, "start_date": ts(start), "end_date": end and ts(end)}
    history = [kept("A", "2025-01-01 00:00:00", "2025-01-05 00:00:00"), kept("B", "2025-01-01 00:00:00", None), kept("C", "2025-03-01 00:00:00", None),
               kept("C", "2025-03-01 00:00:00", None), kept("X", "2025-02-01 00:00:00", "2025-01-01 00:00:00"), kept("B", "2025-04-02 00:00:00", None)]
    found = segment_history.host_segment_transitions(sources(spark, user_segments=history).user_segments)
    assert sorted(map(tuple, found.collect())) == [("2025-03", "A", "C", 1), ("2025-03", "B", "C", 1)]
