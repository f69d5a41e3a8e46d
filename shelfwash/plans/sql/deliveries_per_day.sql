-- What each landing day holds, which compaction must not change.
SELECT
    landed_at::DATE AS landed_day,
    landed_day < (SELECT max(landed_at)::DATE FROM rating_feed) AS closed,
    count(DISTINCT landed_at) AS deliveries,
    count(*) AS row_count,
    coalesce(sum(book_rating), 0)::BIGINT AS rating_sum
FROM rating_feed
GROUP BY landed_day
