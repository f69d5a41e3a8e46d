-- The country of each location.
SELECT user_id, location, country FROM $cleaned_users
