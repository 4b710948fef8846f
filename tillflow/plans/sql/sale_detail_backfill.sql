SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age,
    user_level, price::DOUBLE AS sku_price, sku_name, quantity AS sku_num, province_id, dt
FROM sales
