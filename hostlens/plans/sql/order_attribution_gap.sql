WITH o AS (
    SELECT DISTINCT order_id, show_id, buyer_id, order_gmv_usd FROM show_orders WHERE show_id IS NOT NULL
),
a AS (
    SELECT o.*, EXISTS (SELECT 1 FROM show_views v WHERE v.show_id = o.show_id AND v.viewer_id = o.buyer_id) AS hit
    FROM o
)
SELECT show_id,
       CAST(count(DISTINCT CASE WHEN hit THEN order_id END) AS BIGINT) AS attributed_orders,
       CAST(count(DISTINCT CASE WHEN NOT hit THEN order_id END) AS BIGINT) AS unattributed_orders,
       CAST(coalesce(sum(CASE WHEN hit THEN coalesce(order_gmv_usd, 0) END), 0) * 0.01 AS DECIMAL(38, 2)) AS attributed_gmv,
       CAST(coalesce(sum(CASE WHEN NOT hit THEN coalesce(order_gmv_usd, 0) END), 0) * 0.01 AS DECIMAL(38, 2)) AS unattributed_gmv
FROM a
GROUP BY show_id
