-- Each country's ten catalogue books with the most readers.
WITH audiences AS (
    SELECT country, isbn, title, count(DISTINCT user_id) AS readers
    FROM $ratings_enriched WHERE book_found AND user_found GROUP BY ALL
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY readers DESC, isbn))::INT AS position,
    isbn, title, readers
FROM audiences
QUALIFY position <= 10
