-- The export records that do not fit their schema, each with the first reason.
SELECT
    source,
    record_id,
    CASE
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN source <> 'books' AND fields[1] IS NOT NULL
            AND try_cast(whole_fields[1] AS BIGINT) IS NULL THEN 'bad_user_id'
        WHEN source = 'ratings' AND fields[3] IS NOT NULL
            AND try_cast(whole_fields[3] AS INT) IS NULL THEN 'bad_rating'
    END AS reason,
    len(fields)::INT AS field_count,
    csv_text
FROM $csv_record_fields
WHERE reason IS NOT NULL
