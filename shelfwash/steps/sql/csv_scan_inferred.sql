-- The ratings after a round trip through CSV.
FROM $cleaned_ratings
