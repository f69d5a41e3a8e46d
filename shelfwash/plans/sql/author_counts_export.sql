-- All authors, from the most prolific to the least.
SELECT
    author,
    count(*) AS book_count,
    row_number() OVER (ORDER BY count(*) DESC, author NULLS LAST) AS position
FROM $cleaned_books
GROUP BY author
