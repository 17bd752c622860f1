WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_replace(
               lower(coalesce(nullif(regexp_extract(source, '^\w+://([^/:?#]+)', 1), ''), source)),
               '^www\.', '') AS host,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT row_id, place,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed
    WINDOW along AS (PARTITION BY row_id ORDER BY place)
),
repeated AS (
    SELECT row_id, place FROM windows
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines)
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS rule_failed
    FROM split LEFT JOIN covered USING (row_id)
),
hosts AS (
    SELECT host, count(*) AS n_docs, count_if(rule_failed)::DOUBLE AS n_failed
    FROM measured WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, round(avg(n_failed / n_docs) OVER (), 12) AS mean,
           round(coalesce(var_samp(n_failed / n_docs) OVER (), 0), 12) AS spread,
           round(avg(1 / n_docs) OVER (), 12) AS by_chance
    FROM hosts
),
verdicts AS (
    SELECT host, spread - mean * (1 - mean) * by_chance AS excess,
           CASE WHEN excess > 0
                THEN least(greatest(mean * (1 - mean) * (1 - by_chance) / excess - 1, 2), 1000)
                ELSE 1000 END AS weight,
           (n_failed + mean * weight) / (n_docs + weight) AS rate,
           rate - 2 * sqrt(rate * (1 - rate) / (n_docs + weight + 1)) > greatest(0.5, mean)
               AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, rule_failed, host,
       rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)
