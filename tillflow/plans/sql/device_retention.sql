WITH firsts AS (
    SELECT mid, dt AS cohort_dt, ch FROM launches
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_dt, ch) AS cohort_size FROM firsts
)
SELECT cohort_dt, c.ch, (dt - cohort_dt)::INT AS day_no, cohort_size,
    count(DISTINCT mid) AS retained, retained / cohort_size AS rate
FROM cohorts c
JOIN launches USING (mid)
GROUP BY cohort_dt, c.ch, day_no, cohort_size
