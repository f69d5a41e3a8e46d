-- Each reader's latest change, or their snapshot row if they have none.
SELECT user_id, location, age, age_anomaly, country, city, region, feed_id
FROM (FROM $user_dimension UNION ALL BY NAME FROM $cleaned_user_rows WHERE feed_id IS NOT NULL)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, feed_id DESC) = 1
