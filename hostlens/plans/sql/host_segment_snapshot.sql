-- uses: live_visits
-- Each live_visits host with its show_host segment at the end of February 2025.
SELECT DISTINCT h.creator_id, coalesce(g.user_segment_daily, 'Segment 1: No Sales') AS host_segment
FROM (SELECT DISTINCT creator_id FROM live_visits) h
LEFT JOIN user_segments g
       ON g.id = h.creator_id AND g.user_type = 'show_host'
      AND date_trunc('month', g.start_date) <= DATE '2025-02-01'
      AND DATE '2025-02-01' < date_trunc('month', coalesce(g.end_date, TIMESTAMP '2025-04-01 00:00:00'))
