-- The rows that each cleaning step changes, and the values that it loses.
WITH books AS (FROM $book_cleaning_steps WHERE feed_id IS NULL),
title_steps(step_no, step_name, was, now) AS (
    SELECT 2, 'encoding', title, after_encoding FROM books
    UNION ALL SELECT 3, 'quotes', after_encoding, after_quotes FROM books
    UNION ALL SELECT 4, 'ampersand', after_quotes, after_ampersand FROM books
    UNION ALL SELECT 5, 'slash', after_ampersand, after_slash FROM books
    UNION ALL SELECT 6, 'white_space', after_slash, after_white_space FROM books
),
effects(step_no, step_name, changed, lost) AS (
    SELECT 1, 'repair', shifted, shifted AND author IS NULL FROM books
    UNION ALL
    SELECT step_no, step_name, was <> now, was <> '' AND now = '' FROM title_steps
    UNION ALL
    SELECT 7, 'year', year IS DISTINCT FROM typed_year::VARCHAR, year <> '' AND typed_year IS NULL
    FROM books
)
SELECT
    step_no, step_name,
    count(*) FILTER (changed) AS rows_changed, count(*) FILTER (lost) AS values_lost
FROM effects
GROUP BY ALL
