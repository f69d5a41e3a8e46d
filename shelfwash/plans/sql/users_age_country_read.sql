-- The readers aged 25 to 44 in the largest country.
WITH users AS $loaded_users
SELECT user_id, age, city, region, country
FROM users
WHERE age BETWEEN 25 AND 44 AND country = (
    SELECT country FROM users WHERE country <> 'Unknown'
    GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
)
