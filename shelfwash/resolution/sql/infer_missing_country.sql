-- Each row without a country, with the leading country among readers of the same city.
WITH users AS $cleaned_users,
winners AS (
    SELECT
        city, country AS inferred_country, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY city) AS vote_share
    FROM users
    WHERE country <> 'Unknown' AND city <> 'Unknown'
    GROUP BY city, country
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, country) = 1
)
SELECT user_id, location, city, inferred_country, coalesce(votes, 0) AS votes, vote_share
FROM users LEFT JOIN winners USING (city)
WHERE country = 'Unknown'
