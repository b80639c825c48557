WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
places AS (
    SELECT doc_id, place,
           CASE word || ' ' || lead(word) OVER onward
               WHEN 'apache license' THEN 'apache'
               WHEN 'cc by' THEN 'cc-by'
               WHEN 'mit license' THEN 'mit'
               WHEN 'gnu general' THEN
                   if(lead(word, 2) OVER onward = 'public' AND lead(word, 3) OVER onward = 'license', 'gpl', NULL)
           END AS label
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
