-- Every host of a started show, bucketed by its live shows of February 2025.
WITH s AS (
    SELECT creator_id, show_id,
           CAST(start_at AS DATE) >= DATE '2025-02-01' AND CAST(start_at AS DATE) < DATE '2025-03-01' AS in_month,
           coalesce(type = 'silent', false) OR coalesce(title ILIKE '%silent%', false) AS silent
    FROM live_shows WHERE start_at IS NOT NULL
),
h AS (
    SELECT creator_id,
           CAST(nullif(count(CASE WHEN in_month THEN show_id END), 0) AS BIGINT) AS month_shows,
           count(CASE WHEN in_month AND NOT silent THEN show_id END) AS live
    FROM s GROUP BY creator_id
)
SELECT creator_id, month_shows,
       CAST(CASE WHEN month_shows IS NOT NULL THEN live END AS BIGINT) AS month_live_shows,
       CASE WHEN month_shows IS NULL THEN ' No Shows'
            WHEN live = 0 THEN 'Done_Silent_Show_but_No_Live_Show'
            WHEN live BETWEEN 1 AND 5 THEN 'Done_1_to_5_shows'
            WHEN live BETWEEN 6 AND 20 THEN 'Done_5_to_20_shows'
            ELSE 'Done_more_than_20_shows' END AS no_of_live_shows_hosted_bucket
FROM h
