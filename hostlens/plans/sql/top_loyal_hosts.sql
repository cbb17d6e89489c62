-- uses: live_visits, host_viewer_depth, host_show_recency, host_segment_snapshot, host_loyalty
SELECT * FROM host_loyalty
ORDER BY viewer_viewed_20th_plus_show_of_the_host DESC NULLS LAST, creator_id, host_segment
LIMIT 100
