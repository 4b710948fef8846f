SELECT (3 - bit_count(grouping(sku_category1_id, sku_category2_id, sku_category3_id)))::INT
        AS depth,
    sku_category1_id, sku_category2_id, sku_category3_id,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(price * quantity), 0)::DOUBLE AS amount,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers
FROM sales
LEFT JOIN sku_info USING (sku_id)
GROUP BY ROLLUP (sku_category1_id, sku_category2_id, sku_category3_id)
HAVING count(*) > 0
