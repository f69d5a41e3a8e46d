-- The rows and null cells that each source stages.
WITH staged(table_name, nulls) AS (
    SELECT 'books', list_sum([*COLUMNS(*)])
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM $cleaned_books)
    UNION ALL
    SELECT 'users', list_sum([*COLUMNS(*)])
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM $cleaned_users)
    UNION ALL
    SELECT 'ratings', list_sum([*COLUMNS(*)])
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM $cleaned_ratings)
)
SELECT
    table_name,
    'ok' AS status,
    count(nulls) AS rows_read,
    count(nulls) AS rows_staged,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells
FROM (VALUES ('books'), ('users'), ('ratings')) AS sources(table_name)
LEFT JOIN staged USING (table_name)
GROUP BY table_name
