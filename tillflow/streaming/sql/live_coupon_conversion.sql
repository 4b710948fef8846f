WITH claims AS (
    SELECT seq AS claim_seq, record->>'uid' AS uid, record->>'mid' AS mid,
        epoch_us(arrived_at) AS claimed_us
    FROM json_messages
    WHERE topic = 'event' AND (record->>'evid') = 'coupon' AND (record->>'uid') IS NOT NULL
)
SELECT claim_seq, uid, mid, o.id AS order_id,
    (epoch_us(o.arrived_at) - claimed_us) // 1000 AS wait_ms
FROM claims
LEFT JOIN order_messages o
    ON o.user_id = uid AND epoch_us(o.arrived_at) BETWEEN claimed_us AND claimed_us + 3600000000
QUALIFY row_number() OVER (PARTITION BY claim_seq ORDER BY o.arrived_at, o.seq) = 1
