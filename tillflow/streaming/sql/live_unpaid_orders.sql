SELECT id AS order_id, user_id, expires_at, amount::DOUBLE AS total_amount
FROM (
    SELECT * FROM order_changes
    WHERE change_type = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, row_no) = 1
) placed
WHERE status = '1'
    AND epoch_us(expires_at) < (SELECT epoch_us(max(arrived_at)) FROM change_entries)
    AND NOT EXISTS (
        SELECT 1 FROM order_changes paid
        WHERE paid.id = placed.id AND paid.change_type = 'UPDATE' AND paid.status = '2'
            AND epoch_us(paid.arrived_at) <= epoch_us(placed.expires_at)
    )
