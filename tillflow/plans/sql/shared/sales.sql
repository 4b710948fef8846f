-- Each line that has an order, with that order and its buyer as they are now.
SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
    l.sku_id, u.gender AS user_gender,
    trunc((o.dt - try_cast(regexp_extract(u.birthday,
        '^\d{4}-\d\d-\d\d$') AS DATE)) / 365)::INT AS user_age,
    u.user_level, l.price, l.sku_name, l.quantity, o.province_id, o.dt
FROM current_lines l
JOIN current_orders o ON o.id = l.order_id
LEFT JOIN current_users u ON u.id = o.user_id
