-- Each ISBN's most complete cleaned row.
SELECT *, count(*) OVER (PARTITION BY isbn) AS source_rows
FROM $cleaned_books
WHERE isbn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY
        list_count([
            title, author, year::VARCHAR, publisher,
            image_url_small, image_url_medium, image_url_large
        ]) DESC,
        title, author, year, publisher, image_url_small, image_url_medium, image_url_large
) = 1
