WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS quiet
    FROM app_events
    WHERE mid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (quiet > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS number
    FROM gaps
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (evid = 'coupon') AS coupons, count(DISTINCT uid) AS accounts,
    first(pgid ORDER BY ts, seq) AS entry_page, last(pgid ORDER BY ts, seq) AS exit_page
FROM numbered
GROUP BY mid, number
