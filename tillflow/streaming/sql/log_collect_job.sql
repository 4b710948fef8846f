-- Member order and spacing of the payload are free, so compare it as JSON and not as text.
SELECT seq, topic, ts, epoch_ms(ts)::DATE AS dt, payload->>'mid' AS mid,
    list_sort(list_filter(json_keys(payload), lambda name: (payload->>name) IS NOT NULL))
        AS members,
    payload::VARCHAR AS payload
FROM (
    SELECT seq,
        CASE WHEN log IS NULL THEN 'rejected' WHEN (log->>'type') = 'startup' THEN 'startup'
            ELSE 'event' END AS topic,
        if(log IS NULL, NULL, epoch_us(received_at) // 1000) AS ts,
        if(log IS NULL, NULL, json_merge_patch(log, json_object('ts', ts))) AS payload
    FROM request_logs
)
