-- uses: weekly_affinity_fact
SELECT show_start_week,
       CAST(count(DISTINCT CASE WHEN viewer_id IS NOT NULL THEN viewer_id || ':' || show_id END) AS BIGINT) AS show_viewers,
       CAST(count(DISTINCT CASE WHEN viewer_id IS NOT NULL AND is_engaged_viewer = 'Yes' THEN viewer_id || ':' || show_id END) AS BIGINT) AS engaged_show_viewers,
       CAST(count(DISTINCT CASE WHEN viewer_id IS NOT NULL AND is_ordered = 'yes' THEN viewer_id || ':' || show_id END) AS BIGINT) AS buying_show_viewers
FROM weekly_affinity_fact
WHERE show_start_week IS NOT NULL
GROUP BY 1
