-- The distinct ratings of each UTC day and reader country.
SELECT
    (rated_at AT TIME ZONE 'UTC')::DATE AS rating_day,
    coalesce(country, 'Unknown') AS country,
    count(*) AS ratings,
    count(*) FILTER (book_rating BETWEEN 1 AND 10) AS scores,
    avg(book_rating) FILTER (book_rating BETWEEN 1 AND 10) AS mean_score
FROM $stream_dedupe_ratings LEFT JOIN $user_dimension USING (user_id)
GROUP BY 1, 2
