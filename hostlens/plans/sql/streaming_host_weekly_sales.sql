-- The final state of the sales stream equals this aggregate of the whole table.
WITH o AS (SELECT DISTINCT order_id, show_id, order_number_items, order_gmv_usd FROM show_orders WHERE show_id IS NOT NULL)
SELECT s.creator_id,
       strftime(CAST(s.start_at AS DATE) - CAST(dayofweek(s.start_at) AS INTEGER), '%Y-%m-%d') AS show_start_week,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(coalesce(o.order_number_items, 0)) AS BIGINT) AS total_order_items,
       CAST(sum(coalesce(o.order_gmv_usd, 0)) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv
FROM o JOIN live_shows s ON s.show_id = o.show_id
WHERE s.start_at IS NOT NULL
GROUP BY 1, 2
