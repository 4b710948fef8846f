SELECT sku_tm_id, count(*) AS buyers, count(*) FILTER (order_count >= 2) AS repeat_buyers,
    repeat_buyers / buyers AS repurchase_rate
FROM (
    SELECT sku_tm_id, count(DISTINCT order_id) AS order_count
    FROM sales
    JOIN sku_info USING (sku_id)
    WHERE sku_tm_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY sku_tm_id, user_id
)
GROUP BY sku_tm_id
