WITH p AS (SELECT DISTINCT show_id, viewer_id FROM show_views WHERE viewer_id IS NOT NULL),
w AS (
    SELECT p.show_id, p.viewer_id, s.creator_id,
           strftime(CAST(s.start_at AS DATE) - CAST(dayofweek(s.start_at) AS INTEGER), '%Y-%m-%d') AS show_start_week
    FROM p JOIN live_shows s ON s.show_id = p.show_id
)
SELECT *, CAST(rank() OVER (PARTITION BY viewer_id, creator_id ORDER BY show_start_week ASC NULLS LAST) AS BIGINT) AS no_of_shows_viewed
FROM w
