WITH facts AS (
    SELECT dt, mid FROM launches UNION ALL BY NAME SELECT dt, id, amount FROM current_orders
), tiles AS (
    SELECT dt, unnest(['launches', 'dau', 'orders', 'order_amount']) AS metric,
        unnest([count(mid), count(DISTINCT mid), count(id), coalesce(sum(amount), 0)]) AS value
    FROM facts
    GROUP BY dt
)
SELECT t.dt, t.metric, t.value::DOUBLE AS value, coalesce(y.value, 0)::DOUBLE AS yesterday,
    (100 * (t.value - y.value))::DOUBLE / nullif(y.value, 0)::DOUBLE AS change_pct
FROM tiles t
LEFT JOIN tiles y ON y.metric = t.metric AND y.dt = t.dt - 1
