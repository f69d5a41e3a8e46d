-- The country of each lower-case spelling.
SELECT lower(spelling) AS spelling, min(country) AS country FROM country_spellings GROUP BY 1
