WITH runs AS (
    SELECT unnest(regexp_extract_all(title, '[\x{4E00}-\x{9FFF}]+')) AS run
    FROM (SELECT DISTINCT title FROM line_titles)
), places AS (
    SELECT substr(run, start, size) AS word,
        if(start > 1, substr(run, start - 1, 1), row_number() OVER ()::VARCHAR) AS on_left,
        if(start + size <= length(run), substr(run, start + size, 1),
            row_number() OVER ()::VARCHAR) AS on_right
    FROM (SELECT run, unnest(range(1, length(run) + 1)) AS start FROM runs), range(1, 7) sizes(size)
    WHERE start + size - 1 <= length(run)
), counts AS (
    SELECT word, count(*) AS occurrences,
        least(entropy(on_left), entropy(on_right)) * ln(2) AS freedom
    FROM places
    GROUP BY word
)
SELECT s.word, s.occurrences,
    min(ln(s.occurrences::DOUBLE * (SELECT sum(length(run)) FROM runs)
        / (head.occurrences * tail.occurrences))) AS cohesion,
    s.freedom
FROM (SELECT *, unnest(range(1, length(word))) AS split FROM counts) s
JOIN counts head ON head.word = left(s.word, split)
JOIN counts tail ON tail.word = substr(s.word, split + 1)
ANTI JOIN search_words known ON known.word = s.word
WHERE s.occurrences >= 5 AND s.freedom >= 1.5
GROUP BY s.word, s.occurrences, s.freedom
HAVING cohesion >= 2
