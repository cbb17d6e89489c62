-- Per month: hosts with a started live show, and whether each also had one the month before.
WITH active AS (
    SELECT DISTINCT creator_id, CAST(date_trunc('month', start_at) AS DATE) AS m
    FROM live_shows
    WHERE start_at IS NOT NULL
      AND NOT (coalesce(type = 'silent', false) OR coalesce(title ILIKE '%silent%', false))
)
SELECT strftime(a.m, '%Y-%m') AS show_month,
       CAST(count(*) AS BIGINT) AS active_hosts,
       CAST(count(p.creator_id) AS BIGINT) AS returning_hosts,
       CAST(count(*) - count(p.creator_id) AS BIGINT) AS new_or_back_hosts
FROM active a
LEFT JOIN active p ON p.creator_id = a.creator_id AND p.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
GROUP BY a.m
