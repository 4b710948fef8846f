SELECT dt, strftime(first_launch, '%H') AS hour, count(*) AS devices
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS dt, log->>'mid' AS mid,
        make_timestamp(min(epoch_us(received_at))) AS first_launch
    FROM request_logs
    WHERE (log->>'type') = 'startup' AND (log->>'mid') IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
