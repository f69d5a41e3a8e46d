-- How often each title rule finds its text, at first and at its turn.
WITH RECURSIVE rules(rule_no, find_text, replacement) AS (
    VALUES
        (1, 'í²', 'ò'), (2, 'í¨', 'è'), (3, 'í¡', 'à'), (4, 'Ã?Â©', 'é'), (5, 'Ã?Â', 'à'),
        (6, 'Ã?Â¨', 'è'), (7, 'Ã?Âª', 'ê'), (8, 'Ã?Â«', 'ë'), (9, 'Ã?Â´', 'ô'), (10, 'Ã?Â®', 'î'),
        (11, 'Ã?Â¯', 'ï'), (12, 'Ã?Â¹', 'ù'), (13, 'Ã?Â§', 'ç'), (14, 'Ã³', 'ó'), (15, 'Ã±', 'ñ'),
        (16, 'Ã¡', 'á'), (17, 'Ã©', 'é'), (18, 'Ã', 'í')
),
turns(rule_no, original, seen) AS (
    SELECT 1, title, title FROM $repaired_book_rows WHERE feed_id IS NULL
    UNION ALL
    SELECT rule_no + 1, original, replace(seen, find_text, replacement)
    FROM turns JOIN rules USING (rule_no)
)
SELECT
    rule_no,
    find_text,
    replacement,
    count(*) FILTER (contains(original, find_text)) AS titles_containing,
    count(*) FILTER (contains(seen, find_text)) AS titles_changed,
    coalesce(sum(len(string_split(seen, find_text)) - 1), 0)::BIGINT AS occurrences
FROM rules LEFT JOIN turns USING (rule_no)
GROUP BY ALL
