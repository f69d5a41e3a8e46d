-- Every book row with its title after each cleaning step, and its typed year.
SELECT
    *,
    title
        .replace('í²', 'ò').replace('í¨', 'è').replace('í¡', 'à')
        .replace('Ã?Â©', 'é').replace('Ã?Â', 'à')
        .replace('Ã³', 'ó').replace('Ã±', 'ñ').replace('Ã¡', 'á').replace('Ã©', 'é')
        .replace('Ã', 'í') AS after_encoding,
    regexp_replace(after_encoding, '[\\"]', '', 'g') AS after_quotes,
    replace(after_quotes, '&amp;', '&') AS after_ampersand,
    replace(after_ampersand, '/', ', ') AS after_slash,
    trim(regexp_replace(after_slash, '[[:space:]]+', ' ', 'g'), ' ') AS after_white_space,
    CASE
        WHEN regexp_full_match(year, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(year AS INT)
    END AS typed_year
FROM $repaired_book_rows
