-- Merge overlapping or touching intervals of each (host, label); NULL end = open.
WITH r AS (
    SELECT id, user_segment_daily, start_date, coalesce(end_date, TIMESTAMP '9999-12-31 00:00:00') AS e
    FROM user_segments
    WHERE user_type = 'show_host' AND user_segment_daily IS NOT NULL
),
f AS (
    SELECT *, CASE WHEN max(e) OVER (PARTITION BY id, user_segment_daily ORDER BY start_date, e
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_date
                   THEN 0 ELSE 1 END AS opens
    FROM r
),
n AS (
    SELECT *, sum(opens) OVER (PARTITION BY id, user_segment_daily ORDER BY start_date, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM f
)
SELECT id, user_segment_daily, min(start_date) AS start_date,
       CASE WHEN max(e) = TIMESTAMP '9999-12-31 00:00:00' THEN NULL ELSE max(e) END AS end_date
FROM n
GROUP BY id, user_segment_daily, island
