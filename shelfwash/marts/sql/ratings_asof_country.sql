-- Each delivered rating with its reader's country then and now.
WITH history AS $user_place_history
SELECT
    feed_id, rating.user_id, isbn, rated_at,
    past.country AS country_then, present.country AS country_now
FROM rating_feed AS rating
LEFT JOIN history AS past
    ON past.user_id = rating.user_id
    AND rated_at >= coalesce(past.valid_from, '-infinity')
    AND rated_at < coalesce(past.valid_to, 'infinity')
LEFT JOIN history AS present ON present.user_id = rating.user_id AND present.valid_to IS NULL
