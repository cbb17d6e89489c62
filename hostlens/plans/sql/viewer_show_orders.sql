WITH o AS (SELECT DISTINCT * FROM show_orders WHERE show_id IS NOT NULL)
SELECT show_id, buyer_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(coalesce(order_number_items, 0)) AS BIGINT) AS total_order_items,
       CAST(sum(coalesce(order_number_items_giveaway, 0)) AS BIGINT) AS total_order_number_items_giveaway,
       CAST(sum(coalesce(order_gmv_usd, 0)) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv,
       EXISTS (SELECT 1 FROM show_views v WHERE v.show_id = o.show_id AND v.viewer_id = o.buyer_id) AS viewed
FROM o
GROUP BY show_id, buyer_id
