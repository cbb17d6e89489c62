-- The final state of the audience stream equals this aggregate of the whole table.
SELECT show_id,
       CAST(count(DISTINCT viewer_id) AS BIGINT) AS viewers,
       CAST(count(DISTINCT CASE WHEN viewer_id <> host_id AND (
                 host_follow_clicks > 0 OR sent_show_comments_clicks > 0 OR sent_show_reactions_clicks > 0
              OR show_listing_likes_clicks > 0 OR show_bid_clicks > 0 OR show_listing_detail_clicks > 0
              OR show_host_closet_clicks > 0 OR show_giveaways_entered_clicks > 0
              OR total_watched_show_minutes >= 1) THEN viewer_id END) AS BIGINT) AS engaged_viewers,
       CAST(count(*) AS BIGINT) AS rows_received
FROM show_views
GROUP BY show_id
