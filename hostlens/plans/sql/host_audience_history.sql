-- uses: live_visits
WITH months AS (
    SELECT creator_id, unnest(generate_series(date_trunc('month', min(start_at)), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS began
    FROM live_visits GROUP BY creator_id
)
SELECT creator_id, strftime(began, '%Y-%m') AS month,
       count(DISTINCT show_id) AS show_count,
       count(DISTINCT viewer_id) AS viewer_count,
       count(DISTINCT viewer_id) FILTER (no_of_shows_viewed > 5) AS repeat_viewers,
       count(DISTINCT viewer_id) FILTER (no_of_shows_viewed > 20) AS loyal_viewers
FROM months JOIN live_visits USING (creator_id)
WHERE start_at < began + INTERVAL 1 MONTH
GROUP BY creator_id, began
