-- The users table, without its load time.
SELECT
    user_id, location, age::BIGINT AS age, age_anomaly::BIGINT AS age_anomaly,
    city, region, country,
    CASE WHEN age < 0 THEN 0 WHEN age >= 100 THEN 11 ELSE age // 10 + 1 END::BIGINT AS age_bucket
FROM $cleaned_users
