SELECT o.id AS order_id, o.user_id, v.id IS NOT NULL AS known_then, v.user_level AS level_then,
    u.user_level AS level_now
FROM current_orders o
LEFT JOIN current_users u ON u.id = o.user_id
LEFT JOIN user_info v ON v.id = o.user_id AND epoch_us(v.arrived_at) <= epoch_us(o.created)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.arrived_at DESC, v.seq DESC) = 1
