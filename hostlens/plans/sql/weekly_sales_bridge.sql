-- uses: weekly_affinity_fact, show_period_labels
WITH placed AS (
    SELECT DISTINCT o.order_id, w.show_start_week, coalesce(o.order_gmv_usd, 0) AS cents,
           w.show_id IS NOT NULL AND EXISTS (FROM show_views v WHERE v.show_id = o.show_id AND v.viewer_id = o.buyer_id) AS seen
    FROM show_orders o LEFT JOIN show_period_labels w ON w.show_id = o.show_id
),
raw AS (
    SELECT show_start_week, count(*) AS orders, count(*) FILTER (NOT seen) AS unseen,
           sum(cents) AS cents, coalesce(sum(cents) FILTER (NOT seen), 0) AS unseen_cents
    FROM placed GROUP BY show_start_week
),
fact AS (
    SELECT show_start_week, sum(total_orders) AS orders, CAST(sum(total_order_gmv) * 100 AS HUGEINT) AS cents
    FROM weekly_affinity_fact GROUP BY show_start_week
),
both_sides AS (
    SELECT raw.*, coalesce(fact.orders, 0) AS reported, coalesce(fact.cents, 0) AS reported_cents
    FROM raw LEFT JOIN fact ON fact.show_start_week IS NOT DISTINCT FROM raw.show_start_week
)
SELECT show_start_week, orders AS total_orders, unseen AS unattributed_orders,
       reported - orders + unseen AS repeated_orders, reported AS reported_orders,
       CAST(cents * 0.01 AS DECIMAL(38, 2)) AS total_gmv,
       CAST(unseen_cents * 0.01 AS DECIMAL(38, 2)) AS unattributed_gmv,
       CAST((reported_cents - cents + unseen_cents) * 0.01 AS DECIMAL(38, 2)) AS repeated_gmv,
       CAST(reported_cents * 0.01 AS DECIMAL(38, 2)) AS reported_gmv
FROM both_sides
