-- The city of each location.
SELECT user_id, location, city FROM $cleaned_users
