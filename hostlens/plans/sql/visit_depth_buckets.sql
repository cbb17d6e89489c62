-- uses: visit_rank_by_time
SELECT creator_id, viewer_id, max(no_of_shows_viewed) AS max_rank,
       CASE WHEN max(no_of_shows_viewed) = 1 THEN 'new_viewer_to_the_host'
            WHEN max(no_of_shows_viewed) BETWEEN 2 AND 5 THEN 'viewed_the_2nd_to_5th_show_of_the_host'
            WHEN max(no_of_shows_viewed) BETWEEN 6 AND 20 THEN 'viewed_the_6th_to_20th_show_of_the_host'
            WHEN max(no_of_shows_viewed) > 20 THEN 'viewed_20th_+_show_of_the_host' END AS visit_bucket
FROM visit_rank_by_time
GROUP BY creator_id, viewer_id
