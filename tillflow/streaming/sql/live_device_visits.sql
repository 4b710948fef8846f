WITH logs AS (
    SELECT seq, topic, record->>'mid' AS mid, epoch_us(arrived_at) AS at_us
    FROM json_messages
    WHERE topic IN ('startup', 'event') AND (record->>'mid') IS NOT NULL
), gaps AS (
    SELECT *, at_us - lag(at_us) OVER (PARTITION BY mid ORDER BY at_us, seq) AS quiet FROM logs
), visits AS (
    SELECT *, count(*) FILTER (quiet > 1800000000) OVER (PARTITION BY mid ORDER BY at_us) AS visit
    FROM gaps
)
SELECT mid, make_timestamp(min(at_us)) AS started_at, make_timestamp(max(at_us)) AS ended_at,
    count(*) FILTER (topic = 'startup') AS launches, count(*) FILTER (topic = 'event') AS events
FROM visits
GROUP BY mid, visit
