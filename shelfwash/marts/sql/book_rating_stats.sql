-- The counts and score statistics of every rated ISBN.
SELECT
    isbn,
    count(*) AS ratings,
    count(DISTINCT user_id) AS readers,
    count(*) FILTER (book_rating = 0) AS unscored,
    count(score) AS scores,
    avg(score) AS mean_score,
    median(score) AS median_score,
    stddev_samp(score) AS stddev_score
FROM $ratings_with_scores
WHERE isbn IS NOT NULL
GROUP BY isbn
