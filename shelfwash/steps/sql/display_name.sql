-- Every distinct location part as it is displayed.
SELECT *, CASE
    WHEN token IN ('', 'n/a', 'none', 'null', 'unknown') THEN 'Unknown'
    WHEN token IN ('dc', 'eu', 'la', 'ny', 'nyc', 'sf', 'uae', 'uk', 'usa') THEN upper(token)
    ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(token, ' ')], ' ')
END AS shown
FROM $normalize_token
