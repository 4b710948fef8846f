-- Each order message and line message that belong together and arrived within an hour.
SELECT l.seq AS line_seq, o.seq AS order_seq, o.arrived_at AS order_arrived_at,
    l.id AS order_detail_id, o.id AS order_id, o.record->>'order_status' AS order_status,
    o.record->>'create_time' AS create_time, o.user_id, l.record->>'sku_id' AS sku_id,
    try_cast(regexp_extract(l.record->>'order_price',
        '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2))::DOUBLE AS sku_price,
    l.record->>'sku_name' AS sku_name,
    try_cast(regexp_extract(l.record->>'sku_num', '^\d{1,6}$') AS BIGINT) AS sku_num,
    o.record->>'province_id' AS province_id, o.created::DATE AS dt
FROM order_messages o
JOIN line_messages l ON l.order_id = o.id
WHERE abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 3600000000
