WITH screened AS (
    SELECT seq, topic, make_timestamp(epoch_us(arrived_at))::DATE AS dt,
        count(*) OVER (PARTITION BY topic, dt) AS total,
        CASE
            WHEN record IS NULL THEN 'malformed'
            WHEN topic IN ('startup', 'event') AND (record->>'mid') IS NULL THEN 'missing_mid'
            WHEN topic NOT IN ('startup', 'event') AND (record->>'id') IS NULL THEN 'missing_id'
            WHEN topic = 'startup' AND seq NOT IN (SELECT seq FROM launch_messages) THEN 'bad_ts'
            WHEN topic = 'new_order' AND seq NOT IN (SELECT seq FROM order_messages)
                THEN 'bad_create_time'
        END AS reason
    FROM json_messages
    WHERE topic IN ('startup', 'event', 'new_order', 'order_detail', 'user_info')
)
SELECT topic, dt, reason, count(*) AS messages, min(seq) AS first_seq, count(*) / total AS share
FROM screened
WHERE reason IS NOT NULL
GROUP BY topic, dt, reason, total
