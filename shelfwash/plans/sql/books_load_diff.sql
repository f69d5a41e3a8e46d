-- The books that the feed adds or changes, and the columns in which they differ.
SELECT
    isbn,
    if(o.isbn IS NULL, 'added', 'changed') AS change_type,
    CASE WHEN o.isbn IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
        CASE WHEN o.author IS DISTINCT FROM n.author THEN 'author' END,
        CASE WHEN o.year IS DISTINCT FROM n.year THEN 'year' END,
        CASE WHEN o.publisher IS DISTINCT FROM n.publisher THEN 'publisher' END,
        CASE WHEN o.image_url_small IS DISTINCT FROM n.image_url_small THEN 'image_url_small' END,
        CASE WHEN o.image_url_medium IS DISTINCT FROM n.image_url_medium
            THEN 'image_url_medium' END,
        CASE WHEN o.image_url_large IS DISTINCT FROM n.image_url_large THEN 'image_url_large' END
    ) END AS changed_columns,
    o.title AS old_title,
    n.title AS new_title
FROM $upsert_books AS n LEFT JOIN $book_dimension AS o USING (isbn)
WHERE changed_columns IS DISTINCT FROM ''
