WITH v AS (
    SELECT DISTINCT s.creator_id, w.viewer_id,
           CAST(s.start_at AS DATE) - CAST(dayofweek(s.start_at) AS INTEGER) AS wk
    FROM show_views w JOIN live_shows s ON s.show_id = w.show_id
    WHERE w.viewer_id IS NOT NULL AND s.start_at IS NOT NULL
),
c AS (SELECT creator_id, viewer_id, min(wk) AS cohort FROM v GROUP BY 1, 2)
SELECT v.creator_id, strftime(c.cohort, '%Y-%m-%d') AS cohort_week,
       CAST((v.wk - c.cohort) / 7 AS INTEGER) AS weeks_after,
       CAST(count(DISTINCT v.viewer_id) AS BIGINT) AS returning_viewers
FROM v JOIN c ON c.creator_id = v.creator_id AND c.viewer_id = v.viewer_id
WHERE (v.wk - c.cohort) / 7 <= 12
GROUP BY 1, 2, 3
