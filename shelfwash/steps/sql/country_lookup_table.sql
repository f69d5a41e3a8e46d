-- Each spelling with its country and the reader rows that end in it.
SELECT spelling, country, count(last_part) AS user_rows
FROM $country_lookup LEFT JOIN $split_location ON last_part = spelling
GROUP BY spelling, country
