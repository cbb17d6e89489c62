WITH s AS (
    SELECT show_id, creator_id, CAST(start_at AS DATE) - CAST(dayofweek(start_at) AS INTEGER) AS wk FROM live_shows
),
g AS (
    SELECT id, user_segment_daily AS label,
           CAST(start_date AS DATE) - CAST(dayofweek(start_date) AS INTEGER) AS lo,
           CAST(coalesce(end_date, TIMESTAMP '2025-04-01 00:00:00') AS DATE)
             - CAST(dayofweek(coalesce(end_date, TIMESTAMP '2025-04-01 00:00:00')) AS INTEGER) AS hi
    FROM user_segments WHERE user_type = 'show_host'
)
SELECT DISTINCT s.show_id, s.creator_id, strftime(s.wk, '%Y-%m-%d') AS show_start_week,
       coalesce(g.label, 'Segment 1: No Sales') AS host_segment
FROM s LEFT JOIN g ON g.id = s.creator_id AND g.lo < s.wk AND s.wk <= g.hi
