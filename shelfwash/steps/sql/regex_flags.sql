-- Whether each author is four digits, and whether it holds any.
SELECT
    isbn,
    author,
    coalesce(regexp_full_match(author, '[0-9]{4}'), false) AS is_four_digits,
    coalesce(regexp_matches(author, '[0-9]'), false) AS has_digit
FROM raw_books
