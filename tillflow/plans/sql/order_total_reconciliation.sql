SELECT order_id,
    CASE WHEN NOT has_order THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
        WHEN total IS NULL OR readable < line_count THEN 'unreadable'
        WHEN total <> summed THEN 'mismatch' END AS problem,
    line_count, summed::DOUBLE AS lines_amount, total::DOUBLE AS total_amount
FROM (
    SELECT coalesce(o.id, l.order_id) AS order_id, count(o.id) > 0 AS has_order,
        max(o.amount) AS total, count(l.id) AS line_count, count(price * quantity) AS readable,
        coalesce(sum(price * quantity), 0) AS summed
    FROM current_orders o
    FULL JOIN current_lines l ON l.order_id = o.id
    GROUP BY 1
)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
