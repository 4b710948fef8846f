SELECT epoch_ms(ts)::DATE AS dt, count(DISTINCT seq) AS events,
    count(*) - count(DISTINCT seq) AS repeats_removed,
    count(DISTINCT seq) FILTER (make_timestamp(epoch_us(arrived_at))::DATE <> epoch_ms(ts)::DATE)
        AS moved_in,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM event_logs
GROUP BY dt
