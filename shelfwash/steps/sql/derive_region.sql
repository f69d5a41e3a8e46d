-- The region of each location.
SELECT user_id, location, region FROM $cleaned_users
