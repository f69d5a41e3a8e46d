-- The snapshot's books, with a null feed_id, and the feed's, with shifted values moved back.
WITH delivered AS (
    SELECT feed_id, changed_at, nullif(COLUMNS(* EXCLUDE (feed_id, changed_at, landed_at)), '')
    FROM (FROM raw_books UNION ALL BY NAME FROM book_feed)
),
flagged AS (
    SELECT *, coalesce(regexp_full_match(author, '[0-9]{4}'), false) AS shifted FROM delivered
)
SELECT
    * REPLACE (
        if(shifted, string_split(title, '";')[1], title) AS title,
        if(shifted, string_split(title, '";')[2], author) AS author,
        if(shifted, author, year) AS year,
        if(shifted, year, publisher) AS publisher,
        if(shifted, image_url_medium, image_url_large) AS image_url_large
    ),
    if(shifted, publisher, image_url_small) AS realigned_small,
    if(shifted, image_url_small, image_url_medium) AS realigned_medium
FROM flagged
