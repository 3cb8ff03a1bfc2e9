-- Where each document names one of the three base families of licences.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), phrases AS (
    SELECT doc_id, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER in_order = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER in_order = 'public'
                AND lead(word, 2) OVER in_order = 'license' THEN 'gpl'
        END AS label
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN phrases USING (doc_id)
GROUP BY doc_id
