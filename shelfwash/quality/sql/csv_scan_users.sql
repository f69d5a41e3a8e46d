-- The readers export, read by position, with nulls for bad ids.
SELECT try_cast(whole_fields[1] AS BIGINT) AS user_id, fields[2] AS location, fields[3] AS age
FROM $csv_record_fields
WHERE source = 'users' AND regexp_matches(csv_text, '\S')
