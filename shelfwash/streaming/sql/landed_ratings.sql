-- Every delivered rating with its UTC landing day.
SELECT *, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day FROM rating_feed
