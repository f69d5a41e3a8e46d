-- Where the base licence phrases stand among each document's words.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM worded
), places AS (
    SELECT doc_id, start, CASE
        WHEN [word, lead(word) OVER next] = ['cc', 'by'] THEN 'cc-by'
        ELSE CASE [word, lead(word) OVER next, lead(word, 2) OVER next]
            WHEN ['general', 'public', 'license'] THEN 'gpl'
            WHEN ['all', 'rights', 'reserved'] THEN 'reserved' END END AS label
    FROM numbered
    WINDOW next AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
