WITH totals AS (
    SELECT dt, sku_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(price * quantity), 0) AS exact_amount
    FROM sales
    WHERE sku_id IS NOT NULL
    GROUP BY dt, sku_id
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY exact_amount DESC, sku_id))::INT AS place,
    sku_id, sku_name, units, exact_amount::DOUBLE AS amount
FROM totals
LEFT JOIN sku_info USING (sku_id)
QUALIFY place <= 10
