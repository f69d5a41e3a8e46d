-- Each author spelling with the most used spelling of the same name key.
WITH spellings AS (
    SELECT
        author,
        trim(regexp_replace(lower(author), '[[:space:]."\\]+', ' ', 'g'), ' ') AS name_key,
        count(*) AS book_rows
    FROM $cleaned_books WHERE author IS NOT NULL GROUP BY author
)
SELECT
    *,
    first(author) OVER (PARTITION BY name_key ORDER BY book_rows DESC, author) AS preferred_author,
    count(*) OVER (PARTITION BY name_key) AS variants
FROM spellings
