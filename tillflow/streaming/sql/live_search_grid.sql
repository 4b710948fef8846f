SELECT user_id, s.sku_id, dt, spu_id, sku_tm_id, sku_category1_name, sku_category2_name,
    sku_category3_name, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(sku_price::DECIMAL(24, 2) * sku_num), 0)::DOUBLE AS order_amount
FROM live_sales s
LEFT JOIN sku_info c ON c.sku_id = s.sku_id
WHERE list_has_all(
    regexp_split_to_array(
        translate(s.sku_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n\x{3000}]+'),
    ['smart', 'lamp'])
GROUP BY ALL
