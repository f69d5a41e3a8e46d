-- The cleaned catalogue after an export that trims every value.
SELECT isbn, title, author, year::INT AS year, publisher, COLUMNS('image_url')
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*)::VARCHAR, '\A[\x00- ]+|[\x00- ]+\z', '', 'g'), '')
    FROM $cleaned_books
)
