"""Reference DuckDB SQL queries that define the expected output of some corpus reports.

They run against views named after the tables, and favour readability over performance.
"""

REPEATED_WORD_REPORT = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATE_REPORT = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
    FROM documents
)
WINDOW copies AS (PARTITION BY normalised)
"""

CONTAMINATION_REPORT = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
        least(len(words), 5) AS width
    FROM benchmark
    WHERE width > 0
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS size
    FROM (
        SELECT DISTINCT item_id, words, array_to_string(words[place:place + width - 1], ' ') AS run
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
    )
), held AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)
    ]) AS run
    FROM (
        SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
    ), (SELECT DISTINCT width FROM items)
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM held
    JOIN wanted USING (run)
    GROUP BY doc_id, item_id, words, size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
    coalesce(max(share), 0) AS containment
FROM documents
LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
