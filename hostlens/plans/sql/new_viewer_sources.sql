-- uses: visit_rank_by_time
WITH visits AS (SELECT * FROM visit_rank_by_time WHERE start_at IS NOT NULL AND viewer_id <> creator_id),
firsts AS (
    SELECT viewer_id, creator_id, min(start_at) AS came_at, max(no_of_shows_viewed) > 5 AS stayed
    FROM visits GROUP BY viewer_id, creator_id
),
sources AS (
    SELECT f.viewer_id, f.creator_id, v.creator_id AS source_creator_id
    FROM firsts f JOIN visits v ON v.viewer_id = f.viewer_id AND v.start_at < f.came_at
    QUALIFY row_number() OVER (PARTITION BY f.viewer_id, f.creator_id ORDER BY v.start_at DESC, v.creator_id) = 1
)
SELECT creator_id, source_creator_id, count(*) AS new_viewers, count(*) FILTER (stayed) AS repeat_viewers
FROM firsts LEFT JOIN sources USING (viewer_id, creator_id)
GROUP BY creator_id, source_creator_id
