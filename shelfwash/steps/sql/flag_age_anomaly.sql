-- Each age with its flag.
SELECT *, if(typed_age < 5 OR typed_age > 100, 1, 0) AS age_anomaly FROM $parse_age
