-- The snapshot's readers, with a null feed_id, and the feed's, with normalised location parts.
SELECT
    *,
    len(parts)::INT AS part_count,
    if(len(parts) >= 3 AND regexp_matches(parts[1], '[0-9]'), parts[2], parts[1]) AS city_part,
    parts[-2] AS region_part,
    parts[-1] AS last_part
FROM (
    SELECT
        * REPLACE (nullif(location, '') AS location),
        list_transform(
            regexp_split_to_array(nullif(location, ''), ',[[:space:]]*'),
            lambda part: trim(lower(regexp_replace(part, '[\\"]', '', 'g')), ' ')
        ) AS parts
    FROM (FROM raw_users UNION ALL BY NAME FROM user_feed)
)
