-- Cleaned snapshot and feed books with their decade's partition.
SELECT
    *,
    CASE WHEN year < 1800 THEN 0 WHEN year >= 2030 THEN 24 ELSE (year - 1800) // 10 + 1 END::BIGINT
        AS year_bucket
FROM $cleaned_book_rows
