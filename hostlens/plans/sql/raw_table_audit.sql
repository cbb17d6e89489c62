SELECT 'live_shows' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM live_shows)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows) OR creator_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM live_shows
UNION ALL
SELECT 'show_stats' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM show_stats)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows)) AS orphan_rows FROM show_stats
UNION ALL
SELECT 'show_views' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM show_views)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows) OR viewer_id NOT IN (SELECT user_id FROM user_milestones) OR host_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM show_views
UNION ALL
SELECT 'show_orders' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM show_orders)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows) OR buyer_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM show_orders
UNION ALL
SELECT 'auctions' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM auctions)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows)) AS orphan_rows FROM auctions
UNION ALL
SELECT 'giveaways' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM giveaways)) AS repeated_rows,
       count(*) FILTER (show_id NOT IN (SELECT show_id FROM live_shows)) AS orphan_rows FROM giveaways
UNION ALL
SELECT 'host_follows' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM host_follows)) AS repeated_rows,
       count(*) FILTER (host_id NOT IN (SELECT user_id FROM user_milestones) OR follower_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM host_follows
UNION ALL
SELECT 'user_segments' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_segments)) AS repeated_rows,
       count(*) FILTER (id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM user_segments
UNION ALL
SELECT 'user_milestones' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_milestones)) AS repeated_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM user_milestones
UNION ALL
SELECT 'user_generations' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_generations)) AS repeated_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM user_generations
UNION ALL
SELECT 'user_names' AS table_name, count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_names)) AS repeated_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_milestones)) AS orphan_rows FROM user_names
