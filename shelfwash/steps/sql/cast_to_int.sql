-- Each raw year as an integer.
SELECT
    isbn,
    year,
    try_cast(regexp_extract(year, '\A[[:space:]]*([+-]?[0-9]+)[[:space:]]*\z', 1) AS INT)
        AS typed_year
FROM raw_books
