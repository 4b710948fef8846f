WITH versions AS (
    SELECT 0 AS live, seq, arrived_at, id, gender, user_level, birthday FROM user_info
    UNION ALL
    SELECT 1, seq, arrived_at, record->>'id', record->>'gender', record->>'user_level',
        record->>'birthday'
    FROM json_messages
    WHERE topic = 'user_info'
)
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id,
    u.gender AS user_gender,
    trunc((dt - try_cast(regexp_extract(u.birthday,
        '^\d{4}-\d\d-\d\d$') AS DATE)) / 365)::INT AS user_age,
    u.user_level, sku_price, sku_name, sku_num, province_id, dt
FROM message_pairs
LEFT JOIN versions u ON u.id = user_id AND u.arrived_at <= order_arrived_at
QUALIFY row_number() OVER (
    PARTITION BY order_detail_id
    ORDER BY line_seq DESC, order_seq DESC, u.arrived_at DESC, u.live DESC, u.seq DESC
) = 1
