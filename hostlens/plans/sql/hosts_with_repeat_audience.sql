-- uses: live_visits, host_viewer_depth, host_show_recency, host_segment_snapshot, host_loyalty, host_lifetime_sales, period_live_visits, host_period_audience, host_period_sales, host_period_buyers, host_scorecard
SELECT * EXCLUDE (viewer_viewed_20th_plus_show_of_the_host)
FROM host_scorecard
WHERE viewer_viewed_5th_plus_show_of_the_host > 500
ORDER BY viewer_viewed_5th_plus_show_of_the_host DESC
