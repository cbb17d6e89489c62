-- Per host over the shows that pass the filter below: shows, live shows,
-- auctions in live shows, orders, items, non-giveaway items and sales.
WITH shows AS (
    SELECT show_id, creator_id, start_at,
           coalesce(type = 'silent', false) OR coalesce(title ILIKE '%silent%', false) AS silent
    FROM live_shows
),
auc AS (
    SELECT show_id, count(DISTINCT auction_id) AS n FROM auctions WHERE show_id IS NOT NULL GROUP BY show_id
),
ord AS (
    SELECT show_id, count(DISTINCT order_id) AS n,
           sum(coalesce(order_number_items, 0)) AS items,
           sum(coalesce(order_number_items, 0)) - sum(coalesce(order_number_items_giveaway, 0)) AS nz,
           sum(coalesce(order_gmv_usd, 0)) AS cents
    FROM (SELECT DISTINCT * FROM show_orders) o
    WHERE show_id IS NOT NULL
    GROUP BY show_id
)
SELECT s.creator_id,
       CAST(count(s.show_id) AS BIGINT) AS total_shows,
       CAST(count(CASE WHEN NOT s.silent THEN s.show_id END) AS BIGINT) AS total_live_shows,
       CAST(sum(CASE WHEN NOT s.silent THEN coalesce(a.n, 0) ELSE 0 END) AS BIGINT) AS total_live_auctions,
       CAST(sum(coalesce(o.n, 0)) AS BIGINT) AS total_orders,
       CAST(sum(coalesce(o.items, 0)) AS BIGINT) AS total_order_items,
       CAST(sum(coalesce(o.nz, 0)) AS BIGINT) AS total_nz_order_items,
       CAST(sum(coalesce(o.cents, 0)) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv
FROM shows s
LEFT JOIN auc a ON a.show_id = s.show_id
LEFT JOIN ord o ON o.show_id = s.show_id
WHERE s.start_at IS NOT NULL
GROUP BY s.creator_id
