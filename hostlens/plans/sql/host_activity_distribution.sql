-- uses: live_visits, host_viewer_depth, host_show_recency, host_segment_snapshot, host_loyalty, host_lifetime_sales, period_live_visits, host_period_audience, host_period_sales, host_period_buyers, host_scorecard
SELECT host_segment_as_of_period_end,
       CASE WHEN total_shows IS NULL THEN ' No Shows'
                 WHEN total_live_shows = 0 THEN 'Done_Silent_Show_but_No_Live_Show'
                 WHEN total_live_shows BETWEEN 1 AND 5 THEN 'Done_1_to_5_shows'
                 WHEN total_live_shows BETWEEN 6 AND 20 THEN 'Done_5_to_20_shows'
                 WHEN total_live_shows > 20 THEN 'Done_more_than_20_shows' END AS no_of_live_shows_hosted_bucket,
       CAST(count(creator_id) AS BIGINT) AS host_count,
       CAST(count(CASE WHEN viewer_viewed_5th_plus_show_of_the_host > 500 THEN creator_id END) AS BIGINT) AS viewed_5_plus,
       CAST(count(CASE WHEN viewer_viewed_20th_plus_show_of_the_host > 100 THEN creator_id END) AS BIGINT) AS viewed_20_plus
FROM host_scorecard
GROUP BY 1, 2
ORDER BY 1, 2
