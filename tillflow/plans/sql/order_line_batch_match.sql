WITH o AS (
    SELECT DISTINCT seq AS order_seq, id AS order_id, epoch_us(arrived_at) // 5000000 AS batch
    FROM order_info
), l AS (
    SELECT DISTINCT seq AS line_seq, id, order_id, epoch_us(arrived_at) // 5000000 AS batch
    FROM order_detail
)
SELECT order_seq, line_seq, make_timestamp(batch * 5000000) AS batch_start,
    CASE WHEN line_seq IS NULL THEN 'order_only' WHEN order_seq IS NULL THEN 'line_only'
        ELSE 'matched' END AS state,
    order_id, id AS order_detail_id
FROM o
FULL JOIN l USING (batch, order_id)
