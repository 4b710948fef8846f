SELECT mid, count(*) AS requests, min(ahead) AS min_offset_ms,
    list(ahead ORDER BY ahead)[(count(*) + 1) // 2] AS median_offset_ms, max(ahead) AS max_offset_ms
FROM (
    SELECT log->>'mid' AS mid,
        try_cast(regexp_extract(client_time, '^\d{1,13}$') AS BIGINT)
            - epoch_us(received_at) // 1000 AS ahead
    FROM request_logs
)
WHERE mid IS NOT NULL AND ahead IS NOT NULL
GROUP BY mid
