-- The loaded values when titles and URLs are corrected, 'eu' is noise, and few places are capitals.
WITH places AS (
    SELECT list_transform([city_part, region_part], lambda part: CASE
        WHEN part IS NULL OR part IN ('', 'n/a', 'none', 'null', 'unknown', 'eu') THEN 'Unknown'
        WHEN part IN ('dc', 'ny', 'nyc') THEN upper(part)
        ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(part, ' ')], ' ')
    END) AS shown
    FROM $split_user_rows
    WHERE feed_id IS NULL
), cells(table_name, column_name, value) AS (
    SELECT 'books_stg', unnest(['title', 'image_url_small']), unnest([title, image_url_small])
    FROM $clean_books_corrected
    UNION ALL SELECT 'users_stg', unnest(['city', 'region']), unnest(shown) FROM places
    UNION ALL SELECT 'ratings_stg', 'book_rating', book_rating::VARCHAR FROM raw_ratings
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
