WITH contents AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM current_lines
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY order_id, sku_id
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS together, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON b.order_id = a.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
HAVING together >= 2
