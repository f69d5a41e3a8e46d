-- Every distinct location part and its normal form.
SELECT DISTINCT part, trim(lower(regexp_replace(part, '[\\"]', '', 'g')), ' ') AS token
FROM (
    SELECT unnest(regexp_split_to_array(location, ',[[:space:]]*')) AS part
    FROM raw_users WHERE location <> ''
)
