"""Reference implementations of selected queries in DuckDB SQL, over the same tables."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common.n >= 90 * (a.n + b.n - common.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BASE_QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS w,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS first, unnest(list_transform(
        range(1, len(w) - 3), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
    )) AS words
    FROM split
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS n FROM repeated, range(5) t(step) GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS w FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, w[first:first + 12] AS words
    FROM items, unnest(range(1, greatest(len(w) - 11, 2))) t(first) WHERE len(w) > 0
),
places AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS coming
    FROM places
),
widths AS (SELECT DISTINCT len(words) AS width FROM windows),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(words))) AS hit
    FROM (SELECT doc_id, place, coming[:width] AS words FROM ahead, widths)
    JOIN windows USING (words)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN found USING (doc_id)
"""
