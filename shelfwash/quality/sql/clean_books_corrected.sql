-- The catalogue cleaned with realigned cover URLs and with every encoding rule able to fire.
SELECT
    isbn,
    title
        .replace('Ã?Â©', 'é').replace('Ã?Â¨', 'è').replace('Ã?Âª', 'ê').replace('Ã?Â«', 'ë')
        .replace('Ã?Â´', 'ô').replace('Ã?Â®', 'î').replace('Ã?Â¯', 'ï').replace('Ã?Â¹', 'ù')
        .replace('Ã?Â§', 'ç').replace('Ã?Â', 'à')
        .replace('Ã³', 'ó').replace('Ã±', 'ñ').replace('Ã¡', 'á').replace('Ã©', 'é')
        .replace('Ã', 'í').replace('í²', 'ò').replace('í¨', 'è').replace('í¡', 'à')
        .regexp_replace('[\\"]', '', 'g').replace('&amp;', '&').replace('/', ', ')
        .regexp_replace('[[:space:]]+', ' ', 'g').trim(' ') AS title,
    author,
    typed_year AS year,
    publisher,
    realigned_small AS image_url_small,
    realigned_medium AS image_url_medium,
    image_url_large
FROM $book_cleaning_steps
WHERE feed_id IS NULL
