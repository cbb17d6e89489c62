-- uses: live_visits
SELECT creator_id, live_show_host_activated_at, viewer_id,
       max(no_of_shows_viewed) AS max_no_of_shows_viewed
FROM live_visits
GROUP BY creator_id, live_show_host_activated_at, viewer_id
