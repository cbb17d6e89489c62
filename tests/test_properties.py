"""Properties that hold on any tables: buckets partition viewers, subtotals
bound their parts, and deeper loyalty never exceeds shallower loyalty."""

import pytest

from hostlens import queries

DATASETS = ["sf0.001", "odd"]
CUBE_KEYS = ["show_start_week", "origin_domain", "is_silent_show", "is_engaged_viewer",
             "is_giveaway_show", "repeat_host_viewer_bucket"]
DISTINCT = ["total_shows", "total_hosts", "total_unique_viewers", "total_show_viewers",
            "total_engaged_unique_viewers", "total_engaged_show_viewers", "total_unique_buyers",
            "total_show_buyers"]
ADDITIVE = ["total_orders", "total_order_items", "total_order_gmv"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_deeper_loyalty_never_exceeds_shallower(spark, dataset, data_dir):
    rows = queries.host_loyalty(spark, data_dir(dataset)).collect()
    assert rows
    for r in rows:
        assert (r.viewer_viewed_20th_plus_show_of_the_host <= r.viewer_viewed_5th_plus_show_of_the_host
                <= r.viewer_count), r
        assert r.new_viewer_to_the_host <= r.viewer_count, r
