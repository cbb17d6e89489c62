-- uses: live_visits, host_viewer_depth, host_show_recency, host_segment_snapshot
SELECT d.creator_id, d.live_show_host_activated_at, r.latest_live_show_start_at, r.count_live_shows,
       h.host_segment,
       CAST(count(DISTINCT d.viewer_id) AS BIGINT) AS viewer_count,
       CAST(count(CASE WHEN d.max_no_of_shows_viewed = 1 THEN d.viewer_id END) AS BIGINT) AS new_viewer_to_the_host,
       CAST(count(CASE WHEN d.max_no_of_shows_viewed > 5 THEN d.viewer_id END) AS BIGINT) AS viewer_viewed_5th_plus_show_of_the_host,
       CAST(count(CASE WHEN d.max_no_of_shows_viewed > 20 THEN d.viewer_id END) AS BIGINT) AS viewer_viewed_20th_plus_show_of_the_host
FROM host_viewer_depth d
LEFT JOIN host_show_recency r ON r.creator_id = d.creator_id
LEFT JOIN host_segment_snapshot h ON h.creator_id = d.creator_id
GROUP BY 1, 2, 3, 4, 5
