SELECT 'dau' AS id, '新增日活' AS name, count(DISTINCT mid)::DOUBLE AS value
FROM launches WHERE dt = DATE '2024-02-15'
UNION ALL
SELECT 'order_amount', '交易额', sum(amount)::DOUBLE
FROM current_orders WHERE dt = DATE '2024-02-15'
