SELECT user_id, sku_id, dt, user_gender, user_age, user_level, max(price)::DOUBLE AS order_price,
    k.sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name,
    sku_category2_name, sku_category3_name, spu_id, coalesce(sum(quantity), 0)::BIGINT AS sku_num,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price * quantity), 0)::DOUBLE AS order_amount
FROM sales
LEFT JOIN sku_info k USING (sku_id)
GROUP BY ALL
