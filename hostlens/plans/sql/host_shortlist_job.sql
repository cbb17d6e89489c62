-- uses: live_visits, host_viewer_depth, host_show_recency, host_segment_snapshot, host_loyalty, host_lifetime_sales, period_live_visits, host_period_audience, host_period_sales, host_period_buyers, host_scorecard
-- The job returns exactly the rows of host_scorecard.
SELECT * FROM host_scorecard
