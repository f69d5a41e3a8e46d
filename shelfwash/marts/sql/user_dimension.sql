-- Each reader's preferred cleaned row.
SELECT *, count(*) OVER (PARTITION BY user_id) AS source_rows
FROM $cleaned_users
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY country = 'Unknown', age IS NULL, location, age
) = 1
