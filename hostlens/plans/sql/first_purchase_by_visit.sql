-- uses: visit_rank_by_time
WITH visits AS (
  SELECT creator_id, viewer_id, no_of_shows_viewed AS n,
         bool_or(EXISTS (SELECT 1 FROM show_orders o
                         WHERE o.show_id = v.show_id AND o.buyer_id = v.viewer_id
                           AND o.order_number_items > o.order_number_items_giveaway)) AS bought
  FROM visit_rank_by_time v GROUP BY ALL
)
SELECT creator_id, n AS no_of_shows_viewed, count(*) AS waiting_viewers, count(*) FILTER (bought) AS first_buyers
FROM visits a
WHERE NOT EXISTS (SELECT 1 FROM visits b
                  WHERE b.creator_id = a.creator_id AND b.viewer_id = a.viewer_id AND b.n < a.n AND b.bought)
GROUP BY creator_id, n
