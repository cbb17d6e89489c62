-- uses: period_live_visits
SELECT creator_id,
       CAST(count(DISTINCT viewer_id) AS BIGINT) AS unique_viewer,
       CAST(count(DISTINCT CASE WHEN CAST(start_at AS DATE) = CAST(show_viewer_activated_at AS DATE) THEN viewer_id END) AS BIGINT) AS new_viewer,
       CAST(count(DISTINCT CASE WHEN is_engaged_viewer = 'Yes' THEN viewer_id END) AS BIGINT) AS engaged_viewer
FROM period_live_visits
GROUP BY creator_id
