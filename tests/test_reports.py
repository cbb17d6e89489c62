"""The shortlist reports over a hand-built scorecard: who passes a threshold, what
is summed, and in which order rows come."""

from decimal import Decimal

import pytest

from hostlens.plans import shortlist

SCORECARD = """creator_id bigint, host_segment_as_of_period_end string, total_shows bigint, total_live_shows bigint,
    viewer_viewed_5th_plus_show_of_the_host bigint, viewer_viewed_20th_plus_show_of_the_host bigint,
    total_nz_order_items bigint, total_order_gmv decimal(38,2)"""
FEW, NONE = "Done_1_to_5_shows", " No Shows"


@pytest.fixture()
def scorecard(spark):
    return spark.createDataFrame([
        (1, "b", 3, 2, 500, 100, 7, Decimal("1.50")),
        (2, "b", 3, 2, 501, 101, 8, Decimal("2.50")),
        (3, "b", 4, 5, 900, 100, 9, Decimal("4.00")),
        (4, "a", None, None, 700, 300, None, None),
        (5, "a", 1, 1, None, None, 1, Decimal("9.00")),
    ], SCORECARD)


def test_only_hosts_above_a_threshold_are_listed_largest_first(scorecard):
    assert [r.creator_id for r in shortlist.hosts_with_repeat_audience(scorecard).collect()] == [3, 4, 2]
    assert [r.creator_id for r in shortlist.hosts_with_loyal_audience(scorecard).collect()] == [4, 2]


def test_activity_distribution_counts_hosts_above_each_threshold(scorecard):
    got = [tuple(r) for r in shortlist.host_activity_distribution(scorecard).collect()]
    assert got == [("a", NONE, 1, 1, 1), ("a", FEW, 1, 0, 0), ("b", FEW, 3, 2, 1)]


def test_sales_of_hosts_with_a_repeat_or_loyal_audience(scorecard):
    repeat = [tuple(r) for r in shortlist.repeat_host_sales_distribution(scorecard).collect()]
    assert repeat == [("a", NONE, 1, None, None), ("b", FEW, 2, 17, Decimal("6.50"))]
    loyal = [tuple(r) for r in shortlist.loyal_host_sales_distribution(scorecard).collect()]
    assert loyal == [("a", NONE, 1, None, None), ("b", FEW, 1, 8, Decimal("2.50"))]


def test_top_loyal_hosts_are_cut_at_a_hundred_with_ties_by_host(spark):
    rows = [(i, "s", 7 if i > 50 else None if i == 50 else i) for i in range(1, 151)]
    hosts = spark.createDataFrame(rows, "creator_id bigint, host_segment string, viewer_viewed_20th_plus_show_of_the_host bigint")
    got = [r.creator_id for r in shortlist.top_loyal_hosts(hosts).collect()]
    assert got == [*range(49, 7, -1), 7, *range(51, 108)]


def test_preview_holds_a_hundred_rows_of_the_visits(spark):
    rows = shortlist.live_visits_preview(spark.range(150)).collect()
    assert len({r.id for r in rows}) == len(rows) == 100
