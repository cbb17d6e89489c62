WITH s AS (SELECT show_id, creator_id, start_at, date_trunc('month', start_at) AS mo FROM live_shows),
g AS (
    SELECT id, user_segment_daily AS label, date_trunc('month', start_date) AS lo,
           date_trunc('month', coalesce(end_date, TIMESTAMP '2025-04-01 00:00:00')) AS hi
    FROM user_segments WHERE user_type = 'show_host'
)
SELECT DISTINCT s.show_id, s.creator_id, strftime(s.start_at, '%Y-%m') AS show_start_month,
       coalesce(g.label, 'Segment 1: No Sales') AS host_segment
FROM s LEFT JOIN g ON g.id = s.creator_id AND g.lo < s.mo AND s.mo <= g.hi
