-- uses: monthly_affinity_fact
SELECT creator_id, show_start_month,
       CAST(count(DISTINCT viewer_id) AS BIGINT) AS viewers,
       CAST(count(DISTINCT CASE WHEN is_a_follower = 'Yes' THEN viewer_id END) AS BIGINT) AS follower_viewers,
       CAST(count(DISTINCT CASE WHEN is_ordered = 'yes' THEN viewer_id END) AS BIGINT) AS buyers,
       CAST(count(DISTINCT CASE WHEN is_ordered = 'yes' AND is_a_follower = 'Yes' THEN viewer_id END) AS BIGINT) AS follower_buyers,
       CAST(coalesce(sum(CASE WHEN is_ordered = 'yes' AND is_a_follower = 'Yes' THEN total_order_gmv END), 0) AS DECIMAL(38, 2)) AS order_gmv
FROM monthly_affinity_fact
GROUP BY 1, 2
