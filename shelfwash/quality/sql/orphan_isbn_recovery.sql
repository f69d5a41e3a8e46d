-- The rated ISBNs that the catalogue lacks, and its other spellings of them.
WITH isbns AS $isbn_validation
SELECT
    orphan.isbn, orphan.rating_rows,
    count(listed.isbn) AS candidates, min(listed.isbn) AS matched_isbn
FROM isbns AS orphan
LEFT JOIN isbns AS listed ON listed.isbn13 = orphan.isbn13 AND listed.book_rows > 0
WHERE orphan.book_rows = 0
GROUP BY ALL
