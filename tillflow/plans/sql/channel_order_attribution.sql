SELECT dt, attributed, ch, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
    coalesce(sum(amount), 0)::DOUBLE AS order_amount
FROM (
    SELECT o.dt, o.user_id, o.amount, l.ch, l.seq IS NOT NULL AS attributed
    FROM current_orders o
    LEFT JOIN startup_logs l ON l.uid = o.user_id AND l.ts <= epoch_ms(o.created)
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC, l.seq DESC) = 1
)
GROUP BY ALL
