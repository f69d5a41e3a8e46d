-- The raw rows that carry the shift mark, get repaired, or both.
SELECT
    isbn,
    title,
    author,
    coalesce(contains(title, '";'), false) AS marked,
    coalesce(regexp_full_match(author, '[0-9]{4}'), false) AS repaired,
    len(string_split(nullif(title, ''), '";'))::INT AS title_pieces
FROM raw_books
WHERE marked OR repaired
