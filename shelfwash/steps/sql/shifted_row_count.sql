-- The catalogue's rows, marked rows and repaired rows.
SELECT
    (SELECT count(*) FROM raw_books) AS row_count,
    count(*) FILTER (marked) AS marked_rows,
    count(*) FILTER (repaired) AS repaired_rows
FROM $shifted_row_audit
