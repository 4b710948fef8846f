WITH placed AS (
    SELECT * FROM order_changes WHERE change_type = 'INSERT' AND dt IS NOT NULL
), stored_orders AS (
    SELECT dt, id, amount FROM placed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_no DESC) = 1
), stored_sales AS (
    SELECT o.dt, l.image['id'] AS line_id,
        try_cast(regexp_extract(l.image['sku_num'], '^\d{1,6}$') AS BIGINT) AS quantity
    FROM changed_rows l
    JOIN placed o ON o.id = l.image['order_id']
    WHERE l.source_table = 'order_detail' AND l.change_type = 'INSERT' AND line_id IS NOT NULL
        AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY l.seq DESC, l.row_no DESC, o.seq DESC, o.row_no DESC
    ) = 1
)
SELECT dt, count(id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS order_amount,
    count(line_id) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT * FROM stored_orders UNION ALL BY NAME SELECT * FROM stored_sales)
GROUP BY dt
