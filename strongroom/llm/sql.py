"""DuckDB reference queries for two corpus jobs. The other jobs are tested against brute force."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF line ~ '(?s).*[^\x20\x09-\x0D].*']
               AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS 4 PRECEDING) AS last_five
    FROM placed
), repeats AS (
    SELECT row, count(DISTINCT place - back) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, last_five) > 1), range(5) r(back)
    GROUP BY row
), doubles AS (
    SELECT row, count(*) AS doubled FROM windows WHERE last_five[-2] = word GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
       AND 100 * n_symbols <= 20 * n_words
       AND 100 * n_dup_lines <= 50 * len(lines)
       AND 100 * coalesce(doubled, 0) <= 35 * n_words
       AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 40 * length(body)
       AND 100 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= 50 * word_chars
       AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (row) LEFT JOIN doubles USING (row)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::bit::varchar AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::int]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to,
       replace(coalesce(url, 'about:blank'), ' ', '%20') AS url
FROM payloads
"""
