SELECT s.show_id,
       CASE WHEN count(g.giveaway_id) > 0 THEN 'Yes' ELSE 'No' END AS is_giveaway_show,
       CAST(count(DISTINCT g.giveaway_id) AS BIGINT) AS giveaway_count
FROM live_shows s LEFT JOIN giveaways g ON g.show_id = s.show_id
GROUP BY s.show_id
