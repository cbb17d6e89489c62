-- uses: host_segment_at_month_start, show_silent_flags
WITH active AS (
    SELECT DISTINCT creator_id, date_trunc('month', start_at) AS month
    FROM live_shows JOIN show_silent_flags USING (show_id)
    WHERE start_at IS NOT NULL AND is_silent_show = 'No'
),
labelled AS (SELECT DISTINCT creator_id, show_start_month, host_segment FROM host_segment_at_month_start)
SELECT show_start_month, host_segment, count(*) AS active_hosts, count(*) FILTER (
           NOT EXISTS (FROM active AS next WHERE next.creator_id = active.creator_id AND next.month = active.month + INTERVAL 1 MONTH)
       ) AS churned_hosts
FROM active JOIN labelled ON labelled.creator_id = active.creator_id AND show_start_month = strftime(month, '%Y-%m')
WHERE month <= DATE '2025-02-01'
GROUP BY ALL
