WITH p AS (SELECT DISTINCT show_id, viewer_id FROM show_views WHERE viewer_id IS NOT NULL)
SELECT p.show_id, p.viewer_id, s.creator_id,
       CASE WHEN EXISTS (SELECT 1 FROM host_follows f WHERE f.host_id = s.creator_id AND f.follower_id = p.viewer_id)
            THEN 'Yes' ELSE 'No' END AS is_a_follower
FROM p JOIN live_shows s ON s.show_id = p.show_id
