WITH numbered AS (
    SELECT *, dt - (dense_rank() OVER (PARTITION BY mid ORDER BY dt))::INT AS run FROM launches
), runs AS (
    SELECT *, count(DISTINCT dt) OVER (PARTITION BY mid, run) AS streak FROM numbered
)
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS launches,
    count(DISTINCT dt) AS active_days, max(streak) AS longest_streak,
    count(DISTINCT uid) AS accounts, last(vs ORDER BY ts, seq) FILTER (vs IS NOT NULL) AS last_vs
FROM runs
GROUP BY mid
