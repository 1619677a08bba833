WITH texts AS MATERIALIZED (
    SELECT
        doc_id, source,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines,
        count(*) OVER (PARTITION BY source) AS source_documents
    FROM documents
),
repeated_runs AS (
    SELECT doc_id, unnest(starts) AS start
    FROM (
        SELECT doc_id, run.words, list(run.start) AS starts
        FROM (
            SELECT doc_id, unnest([
                {start: n, words: words[n : n + 2]} FOR n IN range(1, len(words) - 1)
            ]) AS run
            FROM texts
        )
        GROUP BY ALL
        HAVING count(*) > 1
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated_runs)
    GROUP BY ALL
),
judged_lines AS (
    SELECT
        doc_id,
        length(bare) AS chars,
        count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS line_documents,
        line_documents <= greatest(5, 0.001 * source_documents)
            AND (chars < 20 OR line_documents <= 100) AS stays
    FROM (
        SELECT doc_id, source, source_documents, regexp_replace(
            regexp_replace(lower(unnest(lines)), '[^\p{L}\p{M}\p{N}]+', '', 'g'), '\p{N}+', '0', 'g'
        ) AS bare
        FROM texts
    )
),
shares AS (
    SELECT
        doc_id,
        count(*) FILTER (chars > 0 AND NOT stays) AS removed,
        sum(if(stays, chars, 0)) / nullif(sum(chars), 0) AS share
    FROM judged_lines
    GROUP BY ALL
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND coalesce(share, 0) >= 0.3 AS kept,
    coalesce(removed, 0) AS n_removed_lines,
    coalesce(share, 0) AS kept_share
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN shares USING (doc_id)
