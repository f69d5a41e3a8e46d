-- The kinds of value in each export column, and the type that holds them all.
WITH positions AS (
    SELECT source, unnest(generate_series(1, width))::INT AS field_no
    FROM (VALUES ('books', 8), ('users', 3), ('ratings', 3)) AS sources(source, width)
),
kinds AS (
    SELECT source, field_no, CASE
        WHEN record_id IS NULL THEN NULL
        WHEN fields[field_no] IS NULL THEN 'empty'
        WHEN try_cast(whole_fields[field_no] AS INT) IS NOT NULL THEN 'int'
        WHEN try_cast(whole_fields[field_no] AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN regexp_full_match(fields[field_no], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN 'double'
        ELSE 'string'
    END AS kind
    FROM positions LEFT JOIN $csv_record_fields USING (source)
)
SELECT
    source,
    field_no,
    count(*) FILTER (kind = 'empty') AS empty_values,
    count(*) FILTER (kind IN ('int', 'bigint')) AS whole_values,
    count(*) FILTER (kind = 'double') AS decimal_values,
    count(*) FILTER (kind = 'string') AS text_values,
    CASE
        WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
        WHEN decimal_values > 0 THEN 'double'
        WHEN bool_or(kind = 'bigint') THEN 'bigint'
        ELSE 'int'
    END AS inferred_type
FROM kinds
GROUP BY source, field_no
