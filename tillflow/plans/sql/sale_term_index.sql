SELECT dt, term, count(DISTINCT order_detail_id) AS sale_count, count(DISTINCT sku_id) AS products,
    min(order_detail_id) AS first_line_id
FROM (
    SELECT *, unnest(regexp_split_to_array(
        translate(sku_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n\x{3000}]'
    )) AS term
    FROM sales
)
WHERE term <> ''
GROUP BY dt, term
