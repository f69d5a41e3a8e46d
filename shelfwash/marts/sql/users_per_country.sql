-- Readers, implausible ages and missing ages per country.
SELECT
    country,
    count(*) AS user_rows,
    count(*) FILTER (age_anomaly = 1) AS age_anomalies,
    count(*) FILTER (age IS NULL) AS missing_ages
FROM $cleaned_users
GROUP BY country
