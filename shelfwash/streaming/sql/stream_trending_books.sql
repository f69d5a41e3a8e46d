-- The ten most-read books of each 24-hour window, with one window starting every six hours.
WITH windowed AS (
    SELECT
        user_id, isbn,
        to_timestamp((floor(epoch(rated_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
            AS window_start
    FROM rating_feed
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rated_at IS NOT NULL
),
audiences AS (
    SELECT window_start, isbn, count(DISTINCT user_id) AS readers FROM windowed GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY readers DESC, isbn))::INT AS position,
    isbn, readers
FROM audiences
QUALIFY position <= 10
