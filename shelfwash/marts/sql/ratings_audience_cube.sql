-- Ratings by country, age range and decade, with every subtotal.
WITH labelled AS (
    SELECT
        user_id,
        if(book_rating BETWEEN 1 AND 10, book_rating, NULL) AS score,
        coalesce(country, 'Unknown') AS by_country,
        if(age BETWEEN 5 AND 100, (age // 10 * 10)::VARCHAR, 'Unknown') AS by_age,
        if(year BETWEEN 1800 AND 2029, (year // 10 * 10)::VARCHAR, 'Unknown') AS by_decade
    FROM $ratings_enriched
)
SELECT
    coalesce(by_country, '*') AS country,
    coalesce(by_age, '*') AS age_range,
    coalesce(by_decade, '*') AS decade,
    count(*) AS ratings,
    count(DISTINCT user_id) AS readers,
    count(score) AS scores,
    avg(score) AS mean_score
FROM labelled
GROUP BY CUBE (by_country, by_age, by_decade)
HAVING count(*) > 0
