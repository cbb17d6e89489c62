SELECT show_id,
       CASE WHEN coalesce(type = 'silent', false) OR coalesce(title ILIKE '%silent%', false) THEN 'Yes' ELSE 'No' END AS is_silent_show
FROM live_shows
