SELECT row_number() OVER (ORDER BY order_detail_id) AS hit_no, count(*) OVER () AS total,
    order_detail_id, order_id, user_id, sku_id, sku_name, price::DOUBLE AS sku_price, user_gender,
    user_level, user_age
FROM sales
WHERE dt = DATE '2024-02-15'
QUALIFY hit_no BETWEEN 11 AND 20
