-- The parts that each location is read as.
SELECT user_id, location, part_count, city_part, region_part, last_part
FROM $split_user_rows
WHERE feed_id IS NULL
