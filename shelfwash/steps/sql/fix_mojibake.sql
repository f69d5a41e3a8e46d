-- Each title after the encoding rules that can fire.
SELECT
    isbn,
    title,
    title
        .replace('í²', 'ò').replace('í¨', 'è').replace('í¡', 'à')
        .replace('Ã?Â©', 'é').replace('Ã?Â', 'à')
        .replace('Ã³', 'ó').replace('Ã±', 'ñ').replace('Ã¡', 'á').replace('Ã©', 'é')
        .replace('Ã', 'í') AS new_title
FROM raw_books
