SELECT id, record->>'province_id' AS province_id, record->>'consignee' AS consignee,
    record->>'order_comment' AS order_comment,
    left(record->>'consignee_tel', 4) || '*********' AS consignee_tel,
    record->>'order_status' AS order_status, record->>'payment_way' AS payment_way, user_id,
    record->>'img_url' AS img_url, amount::DOUBLE AS total_amount,
    record->>'expire_time' AS expire_time, record->>'delivery_address' AS delivery_address,
    record->>'create_time' AS create_time, record->>'operate_time' AS operate_time,
    record->>'tracking_no' AS tracking_no, record->>'parent_order_id' AS parent_order_id,
    record->>'out_trade_no' AS out_trade_no, record->>'trade_body' AS trade_body,
    created::DATE AS create_date, strftime(created, '%H') AS create_hour
FROM order_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
