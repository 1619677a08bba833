-- Trigrams with absolute discounting. The empty token ends a text and comes before its first word.
WITH texts AS (
    SELECT
        doc_id,
        ${doc_id_crc32} % 5 = 1 AS held_out,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) || [''] AS tokens
    FROM documents
),
events AS MATERIALIZED (
    SELECT
        doc_id, held_out, w,
        lag(w, 1, '') OVER reading AS v,
        lag(w, 2, if(n = 2, '', NULL)) OVER reading AS u
    FROM (
        SELECT doc_id, held_out, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS n FROM texts
    )
    WINDOW reading AS (PARTITION BY doc_id ORDER BY n)
),
training AS (FROM events WHERE NOT held_out),
unigrams AS (SELECT w, count(*) AS c1 FROM training GROUP BY ALL),
bigrams AS (SELECT v, w, count(*) AS c2 FROM training GROUP BY ALL),
trigrams AS (SELECT u, v, w, count(*) AS c3 FROM training GROUP BY ALL),
smoothed AS (
    SELECT
        doc_id, held_out, c1,
        (coalesce(c1, 0) + 0.5) / mass AS p1,
        coalesce((coalesce(c2 - 0.9, 0) + 0.9 * followers2 * p1) / total2, p1) AS p2,
        coalesce((coalesce(c3 - 0.9, 0) + 0.9 * followers3 * p2) / total3, p2) AS p3
    FROM (SELECT *, (SELECT sum(c1) + 0.5 * (count(*) + 1) FROM unigrams) AS mass FROM events)
    LEFT JOIN unigrams USING (w)
    LEFT JOIN bigrams USING (v, w)
    LEFT JOIN trigrams USING (u, v, w)
    LEFT JOIN (SELECT v, sum(c2) AS total2, count(*) AS followers2 FROM bigrams GROUP BY ALL)
        USING (v)
    LEFT JOIN (SELECT u, v, sum(c3) AS total3, count(*) AS followers3 FROM trigrams GROUP BY ALL)
        USING (u, v)
)
SELECT
    doc_id, held_out,
    count(*) AS n_tokens,
    count(c1) AS n_known,
    (SELECT count(*) FROM training) AS train_tokens,
    sum(log10(p1)) AS base_score,
    sum(log10(p3)) AS score
FROM smoothed
GROUP BY doc_id, held_out
