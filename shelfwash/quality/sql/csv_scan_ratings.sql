-- The ratings export, read by position, with nulls for bad numbers.
SELECT
    try_cast(whole_fields[1] AS BIGINT) AS user_id,
    fields[2] AS isbn,
    try_cast(whole_fields[3] AS INT) AS book_rating
FROM $csv_record_fields
WHERE source = 'ratings' AND regexp_matches(csv_text, '\S')
