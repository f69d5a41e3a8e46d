-- Each reader's visits, separated by more than half an hour of silence.
WITH spaced AS (
    SELECT
        *,
        rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTES
            AS after_gap
    FROM rating_feed
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM spaced
)
SELECT
    user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
    count(*) AS feed_rows, count(DISTINCT isbn) AS books
FROM numbered
GROUP BY user_id, visit
