"""DuckDB reference queries for results expressible in SQL, written to mirror their definitions."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
"""

QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

WORDS_OUTSIDE_REPEATED_WINDOWS_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
covered AS (SELECT doc_id, place + step AS place FROM repeated, range(35) AS steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM places ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

_SHINGLES_SQL_TEMPLATE = r"""
    SELECT DISTINCT {key}, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]
    ) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table})
"""

# Assumes that benchmark items have unique ids and at least five words.
BENCHMARK_LEAKS_SQL = f"""
WITH of_documents AS ({_SHINGLES_SQL_TEMPLATE.format(key="doc_id", table="documents")}),
of_items AS ({_SHINGLES_SQL_TEMPLATE.format(key="item_id", table="benchmark")}),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM of_items)
SELECT doc_id, item_id, n_shingles, count(*) AS n_found, n_found / n_shingles AS containment
FROM of_documents JOIN sized USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING 100 * n_found >= 80 * n_shingles
"""
