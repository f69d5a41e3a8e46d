-- Each decade's partition, and the number of yearly partitions that it took over from.
SELECT
    year_bucket,
    count(*) AS row_count,
    if(year_bucket BETWEEN 1 AND 23, count(DISTINCT year), 1) AS old_partitions,
    min(year) AS min_year,
    max(year) AS max_year
FROM $loaded_books
GROUP BY year_bucket
