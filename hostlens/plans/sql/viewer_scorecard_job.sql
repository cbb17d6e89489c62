-- uses: live_visits
WITH visits AS (SELECT * FROM live_visits WHERE viewer_id <> creator_id),
depths AS (SELECT viewer_id, creator_id, max(no_of_shows_viewed) AS depth, max(start_at) AS last_at FROM visits GROUP BY viewer_id, creator_id),
main AS (FROM depths QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY depth DESC, last_at DESC, creator_id) = 1),
bought AS (
    SELECT DISTINCT order_id, buyer_id, creator_id, coalesce(order_gmv_usd, 0) AS cents
    FROM show_orders JOIN live_shows USING (show_id) WHERE start_at IS NOT NULL
)
SELECT viewer_id,
       (SELECT username FROM user_names WHERE user_id = viewer_id) AS username,
       coalesce((SELECT generation FROM user_generations WHERE user_id = viewer_id), 'unknown') AS viewer_generation,
       (SELECT count(*) FROM depths d WHERE d.viewer_id = main.viewer_id) AS hosts_watched,
       (SELECT count(*) FROM depths d WHERE d.viewer_id = main.viewer_id AND depth > 5) AS repeat_hosts,
       (SELECT count(*) FROM depths d WHERE d.viewer_id = main.viewer_id AND depth > 20) AS loyal_hosts,
       creator_id AS main_creator_id, depth AS main_host_depth,
       (SELECT max(start_at) FROM visits v WHERE v.viewer_id = main.viewer_id) AS last_visit_at,
       (SELECT count(*) FROM bought WHERE buyer_id = viewer_id) AS total_orders,
       CAST(coalesce((SELECT sum(cents) FROM bought WHERE buyer_id = viewer_id), 0) * 0.01 AS DECIMAL(38, 2)) AS total_order_gmv,
       CAST(coalesce((SELECT sum(cents) FROM bought b WHERE buyer_id = viewer_id AND b.creator_id = main.creator_id), 0) * 0.01 AS DECIMAL(38, 2)) AS main_host_gmv
FROM main
