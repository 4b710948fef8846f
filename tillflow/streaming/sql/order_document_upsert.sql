SELECT DISTINCT seq, id, user_id, order_status, total_amount, create_time
FROM order_info
QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY id)
