SELECT show_id, start_at,
       strftime(CAST(start_at AS DATE) - CAST(dayofweek(start_at) AS INTEGER), '%Y-%m-%d') AS show_start_week,
       strftime(start_at, '%Y-%m') AS show_start_month,
       CAST(dayofweek(start_at) AS INTEGER) AS day_of_week
FROM live_shows
