-- Per host and show week: giveaway entrants, and those who paid for an order in the host's shows within four weeks.
WITH started AS (
    SELECT show_id, creator_id, CAST(start_at AS DATE) - CAST(dayofweek(start_at) AS INTEGER) AS w
    FROM live_shows
    WHERE start_at IS NOT NULL
),
entrants AS (
    SELECT DISTINCT s.creator_id, v.viewer_id, s.w
    FROM show_views v JOIN started s ON s.show_id = v.show_id
    WHERE v.viewer_id IS NOT NULL AND v.show_giveaways_entered_clicks > 0
),
buys AS (
    SELECT DISTINCT s.creator_id, o.buyer_id, s.w AS buy_w
    FROM (SELECT DISTINCT order_id, show_id, buyer_id, order_gmv_usd FROM show_orders WHERE show_id IS NOT NULL) o
    JOIN started s ON s.show_id = o.show_id
    WHERE o.order_gmv_usd > 0
)
SELECT e.creator_id,
       strftime(e.w, '%Y-%m-%d') AS show_start_week,
       CAST(count(*) AS BIGINT) AS giveaway_entrants,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM buys b
           WHERE b.creator_id = e.creator_id AND b.buyer_id = e.viewer_id
             AND b.buy_w >= e.w AND b.buy_w <= e.w + INTERVAL 28 DAY)) AS BIGINT) AS converted_entrants
FROM entrants e
GROUP BY e.creator_id, e.w
