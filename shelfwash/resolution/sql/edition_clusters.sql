-- Each ISBN's work: the smallest ISBN that it can reach through shared traits.
WITH RECURSIVE books AS (FROM $cleaned_books WHERE isbn IS NOT NULL),
traits(isbn, trait) AS (
    SELECT isbn, [isbn13] FROM $isbn_validation WHERE book_rows > 0 AND isbn13 IS NOT NULL
    UNION
    SELECT isbn, [lower(title), lower(author)] FROM books WHERE title <> '' AND author <> ''
),
reach(isbn, reached) AS (
    SELECT isbn, isbn FROM books
    UNION
    SELECT reach.isbn, other.isbn
    FROM reach JOIN traits AS own ON own.isbn = reached JOIN traits AS other USING (trait)
)
SELECT isbn, min(reached) AS work_id, count(*) AS work_isbns FROM reach GROUP BY isbn
