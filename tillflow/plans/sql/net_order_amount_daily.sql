WITH placed AS (
    SELECT id, dt, amount FROM order_changes
    WHERE change_type = 'INSERT' AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_no DESC) = 1
), fates AS (
    SELECT id, coalesce(change_type = 'DELETE' OR status IN ('5', '6'), false) AS lost
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_no DESC) = 1
)
SELECT dt, count(*) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS gross_amount,
    count(*) FILTER (lost) AS lost_orders,
    coalesce(sum(amount) FILTER (NOT lost), 0)::DOUBLE AS net_amount
FROM placed
JOIN fates USING (id)
GROUP BY dt
