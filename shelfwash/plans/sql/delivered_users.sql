-- The readers as they are delivered in one file, without their load time.
SELECT user_id, location, age, city, region, country FROM $cleaned_users
