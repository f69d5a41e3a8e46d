-- All rated books by audience, with their running share of all links.
SELECT
    isbn,
    count(*) AS readers,
    row_number() OVER by_audience AS position,
    (sum(count(*)) OVER by_audience)::BIGINT AS running_readers,
    running_readers / sum(count(*)) OVER () AS running_share
FROM $reading_links
GROUP BY isbn
WINDOW by_audience AS (ORDER BY count(*) DESC, isbn)
