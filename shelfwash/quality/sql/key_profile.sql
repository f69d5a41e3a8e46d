-- How often the values of each key repeat.
WITH counted(table_name, key_name, copies) AS (
    SELECT 'books', 'isbn', count(*) FROM raw_books GROUP BY nullif(isbn, '')
    UNION ALL SELECT 'users', 'user_id', count(*) FROM raw_users GROUP BY user_id
    UNION ALL SELECT 'ratings', 'user_id', count(*) FROM raw_ratings GROUP BY user_id
    UNION ALL SELECT 'ratings', 'isbn', count(*) FROM $cleaned_ratings GROUP BY isbn
    UNION ALL SELECT 'ratings', 'user_id+isbn', count(*)
    FROM $cleaned_ratings GROUP BY user_id, isbn
)
SELECT
    table_name, key_name, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, max(copies) AS max_rows_per_key
FROM counted
GROUP BY table_name, key_name
