-- Readers and their mean age by city, region and country, and overall.
SELECT
    CASE grouping(country, region, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    country, region, city,
    count(*) AS user_rows,
    count(*) FILTER (age_anomaly = 1) AS age_anomalies,
    avg(age) FILTER (age BETWEEN 5 AND 100) AS mean_age
FROM $cleaned_users
GROUP BY ROLLUP (country, region, city)
