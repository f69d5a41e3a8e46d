-- Every export record with its list of fields: unquoted, and null where empty.
WITH records AS (
    SELECT 'books' AS source, 8 AS width, * FROM books_csv
    UNION ALL SELECT 'users', 3, * FROM users_csv
    UNION ALL SELECT 'ratings', 3, * FROM ratings_csv
)
SELECT
    *,
    list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields,
    [if(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL) FOR field IN fields] AS whole_fields
FROM records
