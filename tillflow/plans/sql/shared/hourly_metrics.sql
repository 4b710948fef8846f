-- The dashboard's two metrics, for every hour that has data.
SELECT 'dau' AS id, dt, hour, count(*)::DOUBLE AS value FROM first_launches GROUP BY dt, hour
UNION ALL
SELECT 'order_amount', dt, hour, sum(amount)::DOUBLE FROM current_orders GROUP BY dt, hour
