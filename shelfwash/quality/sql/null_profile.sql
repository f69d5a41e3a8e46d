-- The nulls in each column of the raw books, the cleaned users and the raw ratings.
WITH books AS (SELECT nullif(COLUMNS(*), '') IS NULL FROM raw_books),
users AS (SELECT COLUMNS(*) IS NULL, false AS ingested_at FROM $cleaned_users),
ratings AS (SELECT COLUMNS(*) IS NULL FROM $cleaned_ratings),
cells(table_name, column_name, is_null) AS (
    SELECT 'books', * FROM (UNPIVOT books ON COLUMNS(*))
    UNION ALL SELECT 'users', * FROM (UNPIVOT users ON COLUMNS(*))
    UNION ALL SELECT 'ratings', * FROM (UNPIVOT ratings ON COLUMNS(*))
)
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count, bool_or(is_null) AS warn
FROM cells
GROUP BY table_name, column_name
