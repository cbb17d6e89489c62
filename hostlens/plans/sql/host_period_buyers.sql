-- Per host, from distinct orders of shows starting in February 2025.
WITH o AS (
    SELECT DISTINCT s.creator_id, o.show_id, o.buyer_id, o.order_id, o.order_number_items, o.order_gmv_usd,
           o.order_number_items - o.order_number_items_giveaway AS nz
    FROM show_orders o
    JOIN live_shows s ON s.show_id = o.show_id
    WHERE o.show_id IS NOT NULL
      AND CAST(s.start_at AS DATE) >= DATE '2025-02-01' AND CAST(s.start_at AS DATE) < DATE '2025-03-01'
)
SELECT creator_id,
       CAST(count(DISTINCT CASE WHEN nz > 0 THEN buyer_id END) AS BIGINT) AS total_nz_buyer,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(coalesce(order_number_items, 0)) AS BIGINT) AS total_order_items,
       CAST(sum(coalesce(nz, 0)) AS BIGINT) AS total_nz_order_items,
       CAST(sum(coalesce(order_gmv_usd, 0)) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv
FROM o
GROUP BY creator_id
