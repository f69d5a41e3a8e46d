-- Each raw age as a whole number.
SELECT user_id, age, try_cast(trunc(try_cast(age AS FLOAT)) AS INT) AS typed_age FROM raw_users
