-- The catalogue export, read by position.
SELECT
    fields[1] AS isbn, fields[2] AS title, fields[3] AS author, fields[4] AS year,
    fields[5] AS publisher, fields[6] AS image_url_small, fields[7] AS image_url_medium,
    fields[8] AS image_url_large
FROM $csv_record_fields
WHERE source = 'books' AND regexp_matches(csv_text, '\S')
