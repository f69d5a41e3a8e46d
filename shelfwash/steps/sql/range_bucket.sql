-- Each cleaned book's partition, by decade and by single year.
SELECT
    isbn,
    year::INT AS year,
    year_bucket AS decade_bucket,
    CASE WHEN year < 1800 THEN 0 WHEN year >= 2030 THEN 231 ELSE year - 1799 END
        AS single_year_bucket
FROM $loaded_books
