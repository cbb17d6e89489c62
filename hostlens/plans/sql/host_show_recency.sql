-- uses: live_visits
SELECT creator_id, max(start_at) AS latest_live_show_start_at,
       CAST(count(DISTINCT show_id) AS BIGINT) AS count_live_shows
FROM live_visits
GROUP BY creator_id
