-- Each reader's places as dated versions.
WITH states AS (
    FROM $user_dimension
    UNION ALL BY NAME (
        FROM $cleaned_user_rows
        WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY feed_id DESC) = 1
    )
),
moves AS (
    FROM states
    QUALIFY [country, region, city] IS DISTINCT FROM
        lag([country, region, city]) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    user_id, (row_number() OVER in_time)::INT AS version_no, country, region, city,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
