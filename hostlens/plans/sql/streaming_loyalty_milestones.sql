-- uses: visit_rank_by_time
SELECT creator_id, viewer_id, milestone, min(start_at) AS reached_at
FROM visit_rank_by_time JOIN (VALUES (5), (20)) AS m(milestone) ON no_of_shows_viewed > milestone
WHERE start_at IS NOT NULL AND viewer_id <> creator_id
GROUP BY creator_id, viewer_id, milestone
