WITH delivered AS (
    SELECT 'startup_logs' AS feed, seq, arrived_at, mid AS key, ts * 1000 AS own_us,
        json_array(*COLUMNS(* EXCLUDE (seq, arrived_at))) AS content
    FROM startup_logs
    UNION ALL
    SELECT 'event_logs', seq, arrived_at, mid, ts * 1000,
        json_array(*COLUMNS(* EXCLUDE (seq, arrived_at)))
    FROM event_logs
    UNION ALL
    SELECT 'order_info', seq, arrived_at, id,
        epoch_us(try_cast(regexp_extract(create_time,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP)),
        json_array(*COLUMNS(* EXCLUDE (seq, arrived_at)))
    FROM order_info
    UNION ALL
    SELECT 'order_detail', seq, arrived_at, id, NULL,
        json_array(*COLUMNS(* EXCLUDE (seq, arrived_at)))
    FROM order_detail
    UNION ALL
    SELECT 'user_info', seq, arrived_at, id, NULL, json_array(*COLUMNS(* EXCLUDE (seq, arrived_at)))
    FROM user_info
)
SELECT feed, make_timestamp(epoch_us(arrived_at))::DATE AS dt, count(*) AS deliveries,
    count(DISTINCT seq) AS messages, count(DISTINCT seq) FILTER (seq > first_seq) AS resent,
    count(DISTINCT seq) FILTER (key IS NULL) AS missing_key,
    if(feed IN ('order_detail', 'user_info'), NULL,
        count(DISTINCT seq) FILTER (epoch_us(arrived_at) - own_us > 300000000)) AS late
FROM (SELECT *, min(seq) OVER (PARTITION BY feed, content) AS first_seq FROM delivered)
GROUP BY feed, dt
