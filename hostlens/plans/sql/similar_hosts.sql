WITH watched AS (
    SELECT DISTINCT creator_id, viewer_id
    FROM show_views JOIN live_shows USING (show_id)
    WHERE viewer_id <> creator_id
),
audience AS (SELECT creator_id, count(*) AS viewers FROM watched GROUP BY ALL),
common AS (
    SELECT one.creator_id, other.creator_id AS similar_creator_id, count(*) AS shared_viewers
    FROM watched AS one JOIN watched AS other ON one.viewer_id = other.viewer_id AND one.creator_id <> other.creator_id
    GROUP BY ALL
),
rated AS (
    SELECT common.*, shared_viewers / (mine.viewers + theirs.viewers - shared_viewers) AS overlap
    FROM common
    JOIN audience AS mine ON mine.creator_id = common.creator_id
    JOIN audience AS theirs ON theirs.creator_id = similar_creator_id
)
SELECT creator_id, similar_creator_id,
       row_number() OVER (PARTITION BY creator_id ORDER BY overlap DESC, similar_creator_id)::INT AS rank,
       shared_viewers, overlap
FROM rated
QUALIFY rank <= 10
