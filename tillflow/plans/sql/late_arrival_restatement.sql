WITH days AS (
    SELECT dt FROM launches UNION SELECT dt FROM current_orders
), at_close AS (
    SELECT d.dt, v.amount
    FROM days d
    JOIN order_versions v ON make_timestamp(epoch_us(v.arrived_at))::DATE <= d.dt
    QUALIFY row_number() OVER (PARTITION BY d.dt, v.id ORDER BY v.seq DESC) = 1 AND v.dt = d.dt
)
SELECT dt,
    (SELECT count(DISTINCT mid) FROM launches l
        WHERE l.dt = d.dt AND make_timestamp(epoch_us(l.arrived_at))::DATE <= l.dt) AS dau_at_close,
    (SELECT count(DISTINCT mid) FROM launches l WHERE l.dt = d.dt) AS dau_final,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM at_close c WHERE c.dt = d.dt) AS amount_at_close,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM current_orders o WHERE o.dt = d.dt)
        AS amount_final
FROM days d
