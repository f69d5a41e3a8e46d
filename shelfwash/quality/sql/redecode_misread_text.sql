-- The values whose characters, taken as Latin-1 bytes, are valid UTF-8.
WITH seen(column_name, raw_value) AS (
    SELECT 'title', title FROM raw_books
    UNION ALL SELECT 'author', author FROM raw_books
    UNION ALL SELECT 'location', location FROM raw_users
),
latin_1 AS (
    SELECT
        *,
        [printf('%02x', ord(c)) FOR c IN string_split(replace(raw_value, 'Ã?Â', 'Ã'), '')] AS bytes
    FROM seen
    WHERE regexp_full_match(raw_value, '[\x00-\xff]*[\x80-\xff][\x00-\xff]*')
)
SELECT
    column_name,
    raw_value,
    try(decode(unhex(list_reduce(bytes, lambda a, b: a || b)))) AS repaired_value,
    count(*) AS row_count
FROM latin_1
WHERE repaired_value IS NOT NULL
GROUP BY ALL
