-- The size, nulls, bad values and lateness of each delivery.
SELECT
    landed_at,
    count(*) AS row_count,
    count(*) - count(user_id) AS null_user_ids,
    count(*) - count(isbn) AS null_isbns,
    count(*) - count(book_rating) AS null_ratings,
    count(*) - count(rated_at) AS null_times,
    count(*) FILTER (book_rating NOT BETWEEN 0 AND 10) AS bad_ratings,
    count(*) FILTER (landed_at > rated_at + INTERVAL 24 HOURS) AS late_rows,
    min(rated_at) AS oldest_rated_at,
    null_user_ids + null_isbns + null_ratings + null_times > 0 AS warn
FROM rating_feed
GROUP BY landed_at
