-- The cleaned readers of the snapshot, with a null feed_id, and of the feed.
WITH parsed AS (
    SELECT
        * REPLACE (try_cast(trunc(try_cast(age AS FLOAT)) AS INT) AS age),
        list_transform([city_part, region_part], lambda part: CASE
            WHEN part IS NULL OR part IN ('', 'n/a', 'none', 'null', 'unknown') THEN 'Unknown'
            WHEN part IN ('dc', 'eu', 'la', 'ny', 'nyc', 'sf', 'uae', 'uk', 'usa') THEN upper(part)
            ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(part, ' ')], ' ')
        END) AS shown
    FROM $split_user_rows
)
SELECT
    user_id,
    location,
    age,
    if(age < 5 OR age > 100, 1, 0) AS age_anomaly,
    coalesce(country, 'Unknown') AS country,
    shown[1] AS city,
    shown[2] AS region,
    feed_id,
    changed_at
FROM parsed LEFT JOIN $country_lookup ON last_part = spelling
