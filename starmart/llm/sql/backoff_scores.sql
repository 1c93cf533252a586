WITH ngrams AS (
    SELECT doc_id, place, word,
        lag(word) OVER in_text || ' ' || word AS pair,
        lag(word, 2) OVER in_text || ' ' || lag(word) OVER in_text || ' ' || word AS triple
    FROM ${document_words}
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
in_other_documents AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS words,
        count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS pairs,
        count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS triples
    FROM ngrams
),
scored AS (
    SELECT doc_id, place, sign(words) + sign(pairs) + sign(triples) AS matched,
        CASE
            WHEN triples > 0 THEN triples / lag(pairs) OVER in_text
            WHEN pairs > 0 THEN pairs / lag(words) OVER in_text
            ELSE greatest(words, 1) / total
        END AS ratio
    FROM in_other_documents
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words,
    coalesce(sum(log10(ratio) + (least(place, 3) - matched) * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
    [
        count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)
    ] AS words_by_order
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
