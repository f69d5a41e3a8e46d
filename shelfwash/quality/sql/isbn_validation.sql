-- Each distinct ISBN with its status, its 13-digit form and its rows in both tables.
WITH counted AS (
    SELECT isbn, count(*) FILTER (listed) AS book_rows, count(*) FILTER (NOT listed) AS rating_rows
    FROM (SELECT isbn, true AS listed FROM raw_books UNION ALL SELECT isbn, false FROM raw_ratings)
    WHERE isbn IS NOT NULL
    GROUP BY isbn
),
coded AS (
    SELECT
        *,
        replace(regexp_replace(isbn, '[ -]', '', 'g'), 'x', 'X') AS bare,
        if(length(bare) BETWEEN 7 AND 9, lpad(bare, 10, '0'), bare) AS code,
        regexp_full_match(code, '[0-9]{9}[0-9X]') AS is_short,
        regexp_full_match(code, '97[89][0-9]{10}') AS is_long,
        if(is_short, '978' || code[1:9], code[1:12]) AS stem
    FROM counted
),
summed AS (
    SELECT
        *,
        list_sum([(strpos('0123456789X', code[i]) - 1) * (11 - i) FOR i IN range(1, 11)]) AS ten,
        list_sum([try_cast(stem[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 13)]) AS twelve
    FROM coded
),
lengthened AS (SELECT *, stem || ((10 - twelve % 10) % 10)::VARCHAR AS long_form FROM summed)
SELECT
    isbn,
    CASE
        WHEN is_short AND ten % 11 = 0 OR is_long AND long_form = code THEN 'valid'
        WHEN is_short OR is_long THEN 'bad_check'
        ELSE 'bad_form'
    END AS status,
    if(status = 'valid', long_form, NULL) AS isbn13,
    book_rows,
    rating_rows
FROM lengthened
