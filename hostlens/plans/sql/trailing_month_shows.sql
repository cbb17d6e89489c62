SELECT show_id, creator_id, start_at, strftime(start_at, '%Y-%m') AS show_start_month
FROM live_shows
WHERE start_at >= TIMESTAMP '2024-08-01 00:00:00' AND start_at < TIMESTAMP '2025-04-01 00:00:00'
