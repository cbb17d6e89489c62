WITH p AS (SELECT DISTINCT show_id, viewer_id FROM show_views WHERE viewer_id IS NOT NULL)
SELECT p.show_id, p.viewer_id, s.creator_id, s.start_at,
       CAST(rank() OVER (PARTITION BY p.viewer_id, s.creator_id ORDER BY s.start_at ASC NULLS LAST) AS BIGINT) AS no_of_shows_viewed
FROM p JOIN live_shows s ON s.show_id = p.show_id
