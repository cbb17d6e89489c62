-- uses: live_visits
WITH shows AS (SELECT DISTINCT creator_id, show_id, start_at FROM live_visits WHERE start_at < TIMESTAMP '2025-04-01'),
pairs AS (
    SELECT creator_id, viewer_id, max(no_of_shows_viewed) AS max_no_of_shows_viewed, max(start_at) AS last_visit_at
    FROM live_visits WHERE viewer_id <> creator_id
    GROUP BY ALL
    HAVING max_no_of_shows_viewed > 5 AND last_visit_at < TIMESTAMP '2025-02-01'
)
SELECT pairs.*, count(*) AS missed_shows
FROM pairs JOIN shows ON shows.creator_id = pairs.creator_id AND start_at > last_visit_at
GROUP BY ALL
HAVING max(start_at) >= TIMESTAMP '2025-02-01'
