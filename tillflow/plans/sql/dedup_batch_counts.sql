SELECT make_timestamp(batch * 3000000) AS batch_start, count(*) AS rows_in,
    count(*) FILTER (unseen) AS rows_unseen,
    count(DISTINCT (mid, dt)) FILTER (unseen) AS rows_kept
FROM (
    SELECT mid, epoch_ms(ts)::DATE AS dt, epoch_us(arrived_at) // 3000000 AS batch,
        batch = min(batch) OVER (PARTITION BY mid, dt) AS unseen
    FROM startup_logs
    WHERE mid IS NOT NULL
)
GROUP BY batch
