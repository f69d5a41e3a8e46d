-- Each title with single spaces and no padding.
SELECT isbn, title, trim(regexp_replace(title, '[[:space:]]+', ' ', 'g'), ' ') AS new_title
FROM raw_books
