WITH o AS (SELECT show_id, count(DISTINCT viewer_id) AS n FROM show_views GROUP BY show_id)
SELECT s.show_id, st.unique_viewers AS reported_viewers,
       CAST(coalesce(o.n, 0) AS BIGINT) AS observed_viewers,
       st.unique_viewers - coalesce(o.n, 0) AS difference,
       CASE WHEN st.unique_viewers IS NULL THEN 'missing'
            WHEN st.unique_viewers = coalesce(o.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM live_shows s
LEFT JOIN show_stats st ON st.show_id = s.show_id
LEFT JOIN o ON o.show_id = s.show_id
