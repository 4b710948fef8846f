WITH layouts(topic, members) AS (VALUES
    ('startup', 'mid uid appid area os ch type vs ts'),
    ('event', 'mid uid appid area os type evid pgid npgid itemid ts'),
    ('new_order', 'id province_id consignee order_comment consignee_tel order_status payment_way '
        || 'user_id img_url total_amount expire_time delivery_address create_time operate_time '
        || 'tracking_no parent_order_id out_trade_no trade_body'),
    ('order_detail', 'id order_id sku_name sku_id order_price img_url sku_num'),
    ('user_info', 'id login_name user_level birthday gender')
)
SELECT seq, topic,
    CASE WHEN members IS NULL THEN 'unknown_topic' WHEN record IS NULL THEN 'malformed'
        ELSE 'ok' END AS status,
    if(status = 'ok', list_transform(split(members, ' '), lambda name: record->>name), NULL)
        AS field_values
FROM json_messages
LEFT JOIN layouts USING (topic)
