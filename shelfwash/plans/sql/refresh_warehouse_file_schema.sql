-- The rows and cluster keys of each partition, with books partitioned by single year.
SELECT
    'books_data' AS table_name,
    CASE WHEN year < 1800 THEN 0 WHEN year >= 2030 THEN 231 ELSE year - 1799 END AS bucket,
    count(*) AS row_count,
    count(DISTINCT [author]) AS cluster_keys
FROM $loaded_books GROUP BY bucket
UNION ALL
SELECT 'users_data', age_bucket, count(*), count(DISTINCT country)
FROM $loaded_users GROUP BY age_bucket
UNION ALL
SELECT 'ratings_data', NULL, count(*), 0
FROM raw_ratings HAVING count(*) > 0
