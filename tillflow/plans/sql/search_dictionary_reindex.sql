WITH RECURSIVE pieces AS (
    SELECT order_detail_id, dt, unnest(regexp_extract_all(title, '[\x{4E00}-\x{9FFF}]+')) AS run
    FROM sales
    JOIN (
        SELECT id, title FROM line_titles
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
    ) ON id = order_detail_id
), dictionaries AS (
    SELECT word,
        unnest(if(epoch_us(added_at) < epoch_us(TIMESTAMP '2024-02-15'), ['old', 'new'], ['new']))
            AS edition
    FROM search_words
    WHERE word <> ''
), steps AS (
    SELECT p.edition, run, start,
        coalesce(arg_max(word, length(word)), substr(run, start, 1)) AS term
    FROM (
        SELECT edition, run, unnest(range(1, length(run) + 1)) AS start
        FROM (SELECT DISTINCT run, unnest(['old', 'new']) AS edition FROM pieces)
    ) p
    LEFT JOIN dictionaries d ON d.edition = p.edition AND left(word, 1) = substr(run, start, 1)
        AND starts_with(substr(run, start), word)
    GROUP BY p.edition, run, start
), cuts AS (
    SELECT * FROM steps WHERE start = 1
    UNION ALL
    SELECT s.* FROM cuts c
    JOIN steps s ON s.edition = c.edition AND s.run = c.run AND s.start = c.start + length(c.term)
)
SELECT order_detail_id, dt,
    coalesce(list(term ORDER BY term) FILTER (edition = 'old'), []) AS terms_removed,
    coalesce(list(term ORDER BY term) FILTER (edition = 'new'), []) AS terms_added
FROM (
    SELECT order_detail_id, dt, term, min(edition) AS edition
    FROM pieces
    JOIN cuts USING (run)
    GROUP BY order_detail_id, dt, term
    HAVING count(DISTINCT cuts.edition) = 1
)
GROUP BY order_detail_id, dt
