-- The order line rows that have an id, with their numbers.
SELECT *,
    try_cast(regexp_extract(order_price,
        '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)) AS price,
    try_cast(regexp_extract(sku_num, '^\d{1,6}$') AS BIGINT) AS quantity
FROM order_detail
WHERE id IS NOT NULL
