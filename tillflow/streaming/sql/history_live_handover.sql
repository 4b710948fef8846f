WITH kept AS (
    SELECT 'daily_active' AS store, epoch_ms(ts + 8 * 3600000)::DATE AS dt, live
    FROM (
        SELECT mid, ts, false AS live FROM launches
        UNION ALL
        SELECT mid, ts, true FROM launch_messages
    )
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, live DESC) = 1
    UNION ALL
    SELECT 'orders', dt, live
    FROM (
        SELECT id, seq, dt, false AS live FROM current_orders
        UNION ALL
        SELECT id, seq, created::DATE, true FROM order_messages
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY live DESC, seq DESC) = 1
    UNION ALL
    SELECT 'sales', dt, live
    FROM (
        SELECT order_detail_id, dt, false AS live FROM sales
        UNION ALL
        SELECT order_detail_id, dt, true FROM live_sales
    )
    QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY live DESC) = 1
)
SELECT store, dt, count(*) AS row_count, count(*) FILTER (live) AS live_rows
FROM kept
GROUP BY ALL
