WITH a AS (SELECT show_id, count(DISTINCT auction_id) AS n FROM auctions GROUP BY show_id),
o AS (
    SELECT show_id, count(DISTINCT order_id) AS n, sum(coalesce(order_number_items, 0)) AS items,
           sum(coalesce(order_number_items_giveaway, 0)) AS gifts, sum(coalesce(order_gmv_usd, 0)) AS cents
    FROM (SELECT DISTINCT * FROM show_orders WHERE show_id IS NOT NULL) GROUP BY show_id
)
SELECT s.show_id, s.creator_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS auction_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.items, 0) AS BIGINT) AS total_order_items,
       CAST(coalesce(o.items, 0) - coalesce(o.gifts, 0) AS BIGINT) AS total_nz_order_items,
       CAST(coalesce(o.cents, 0) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv
FROM live_shows s
LEFT JOIN a ON a.show_id = s.show_id
LEFT JOIN o ON o.show_id = s.show_id
